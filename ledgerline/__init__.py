"""Turn a bank's relational extracts into nested, versioned client events.

Clients, accounts and transactions are packed into change-record sections,
joined, collected into one ordered document per client and published as JSON
files, catalog tables or keyed messages. Every step is a Spark DataFrame
operation over whole tables; see ``ledgerline.plans.client_events`` for the
job itself.
"""
