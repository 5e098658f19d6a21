"""Whole jobs: the client event job, incremental upkeep, stored-table upserts."""
