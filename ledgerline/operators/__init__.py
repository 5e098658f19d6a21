"""DataFrame-to-DataFrame building blocks of the event job and its reports."""
