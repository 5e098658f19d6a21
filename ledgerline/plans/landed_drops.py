"""The daily job: add one landed drop to the stored tables and publish what it touches.

The stored tables are the rows of every drop so far, each drop in a folder of
its own. One commit record makes the client, account and transaction rows of
a drop visible together, and a drop that was committed is never added twice.
Publishing comes after it, from the stored rows, so a run that dies in between
is simply repeated.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerline.plans.client_events import EventOptions, client_events, publish_once
from ledgerline.plans.incremental import affected_clients, clients_of
from ledgerline.schemas import ACCOUNTS_LAYOUT, CLIENTS_LAYOUT, LOAD_COLUMNS, TRANSACTIONS_LAYOUT, nullable
from ledgerline.sinks.commit_log import append_commit, read_commits
from ledgerline.sources.tables import BankSources
from ledgerline.workspace import cut_lineage

TABLES = {
    "clients": nullable(CLIENTS_LAYOUT),
    "accounts": nullable(ACCOUNTS_LAYOUT),
    "transactions": StructType([*nullable(TRANSACTIONS_LAYOUT), *LOAD_COLUMNS]),
}


def _read(spark: SparkSession, folders: list[str]) -> BankSources:
    """The rows of some drops; load columns that a drop lacks are null."""
    read = lambda name: (
        spark.read.schema(TABLES[name]).parquet(*[f"{f}/{name}" for f in folders])
        if folders
        else spark.createDataFrame([], TABLES[name])
    )
    return BankSources(read("clients"), read("accounts"), read("transactions"))


def read_stored(spark: SparkSession, store: str) -> BankSources:
    """The stored tables: the rows of all committed drops."""
    return _read(spark, [entry.payload["folder"] for entry in read_commits(spark, store)])


def add_drop(spark: SparkSession, store: str, name: str, drop: BankSources) -> BankSources:
    """Add a drop's rows to the stored tables, all three at once, and return them as stored.

    Nothing is replaced or deduplicated. A drop of this name that was added
    before stays as it is.
    """
    commits = read_commits(spark, store)
    added = {entry.payload["drop"]: entry.payload["folder"] for entry in commits}
    if name not in added:
        folder = f"{store.rstrip('/')}/drops/drop-{uuid.uuid4().hex}"
        for table, schema in TABLES.items():
            rows = getattr(drop, table)
            rows.select(*[c for c in schema.names if c in rows.columns]).write.mode("errorifexists").parquet(f"{folder}/{table}")
        append_commit(spark, store, commits[-1].sequence + 1 if commits else 0, {"drop": name, "folder": folder})
        added[name] = folder
    return _read(spark, [added[name]])


def touched_clients(stored: BankSources, drop: BankSources) -> DataFrame:
    """``client_id`` of every client with an element that was joined from a row of the drop.

    That is a client with a row in the drop, or one whose account has an
    account row there, or whose known account has transactions there. The
    stored tables hold the drop's rows too.
    """
    new_accounts = drop.accounts.select(F.col("account_id").alias("_account")).where(F.col("_account").isNotNull()).distinct()
    holders = stored.clients.join(new_accounts, F.col("acc_id") == F.col("_account"), "left_semi").select("client_id")
    with_transactions = affected_clients(stored.clients, stored.accounts, drop.transactions)
    return drop.clients.select("client_id").unionByName(holders).unionByName(with_transactions).distinct()


def publish_drop(
    spark: SparkSession, store: str, name: str, drop: BankSources, out: str, options: EventOptions = EventOptions()
) -> tuple[DataFrame, DataFrame]:
    """Add a drop to the stored tables and publish the whole event of every client it touches.

    Events are written under ``out`` as JSON Lines, and so are their keyed
    messages. Returns both as written. A drop without rows publishes nothing.
    """
    own = add_drop(spark, store, name, drop)
    stored = read_stored(spark, store)
    touched = cut_lineage(touched_clients(stored, own))
    events = client_events(stored.with_clients(clients_of(stored.clients, touched)), options)
    return publish_once(spark, events, f"{out}/events", f"{out}/messages")
