"""Upserts into stored, keyed tables: the client table and the event table.

Both are written as new versions of a catalog table (see
``ledgerline.sinks.versioned``), so readers never see a half-applied merge.
An upsert is a keyed anti join plus a union: the shuffle is on the key, and
nulls match nulls where the key may be null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.sinks.versioned import replace_versioned_table
from ledgerline.workspace import stored_keys


def merged_client_extract(target: DataFrame, source: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Contents after upserting ``source`` into ``target`` by ``client_id``.

    For every non-null id in the source the table holds exactly that id's
    distinct source rows; ids only in the target keep their distinct rows;
    target rows with a null id stay as they are. Returns the merged contents
    and the source rows set aside because their id is null.
    """
    incoming = source.where(F.col("client_id").isNotNull()).distinct()
    ids = incoming.select(F.col("client_id").alias("_incoming")).distinct()
    kept = target.where(F.col("client_id").isNotNull()).join(
        ids, F.col("client_id") == F.col("_incoming"), "left_anti"
    ).distinct()
    untouched = target.where(F.col("client_id").isNull())
    merged = kept.unionByName(incoming).unionByName(untouched)
    rejected = source.where(F.col("client_id").isNull())
    return merged, rejected


def merge_client_extract(
    spark: SparkSession, table: str, table_root: str, source: DataFrame, rejected_folder: str
) -> DataFrame:
    """Upsert a client extract into the stored client table in one switch.

    Source rows with a null ``client_id`` are appended to ``rejected_folder``
    instead. Merging the same source again changes nothing.
    """
    merged, rejected = merged_client_extract(spark.read.table(table), source)
    rejected.write.mode("append").parquet(rejected_folder)
    replace_versioned_table(spark, table, table_root, merged)
    return spark.read.table(table)


def upserted_documents(target: DataFrame, run: DataFrame) -> DataFrame:
    """Event table after upserting a run's documents (``client_id``, ``clientData``).

    A client in the run gets its new document, a client only in the target
    keeps its old one; null ids are one key. ``from_current`` marks
    documents from the run.
    """
    run_ids = stored_keys(run.select(F.col("client_id").alias("_run_client")))
    kept = target.join(run_ids, F.col("client_id").eqNullSafe(F.col("_run_client")), "left_anti")
    return run.select("client_id", "clientData", F.lit(True).alias("from_current")).unionByName(
        kept.select("client_id", "clientData", F.lit(False).alias("from_current"))
    )


def document_table_rows(documents: DataFrame) -> DataFrame:
    """Documents in the event table's layout: every document current when stored."""
    return documents.select("client_id", "clientData", F.lit(True).alias("from_current"))


def upsert_client_documents(spark: SparkSession, table: str, table_root: str, run: DataFrame) -> DataFrame:
    """Upsert a run's documents into the keyed event table in one switch.

    The table holds ``client_id``, ``clientData`` and ``from_current`` (see
    :func:`document_table_rows` for a first version).
    """
    current = spark.read.table(table).select("client_id", "clientData")
    replace_versioned_table(spark, table, table_root, upserted_documents(current, run))
    return spark.read.table(table)


def retract_closed_clients(
    spark: SparkSession, table: str, table_root: str, clients: DataFrame, messages_folder: str
) -> DataFrame:
    """Withdraw the events of clients that ``clients`` no longer names.

    Publishes one message per closed client, its ``client_id`` as key and a
    null value, which tells consumers to forget the key, and removes the
    client's document from the event table in one switch. Documents without a
    ``client_id`` stay. Messages come first: a run that dies before the switch
    is repeated in full, and forgetting a key twice does no harm. Returns
    ``client_id`` and ``elements`` of the removed documents; a second run
    finds none.
    """
    stored = spark.read.table(table)
    known = clients.select(F.col("client_id").alias("_known")).where(F.col("_known").isNotNull()).distinct()
    closed = stored_keys(
        stored.where(F.col("client_id").isNotNull())
        .select("client_id", F.size("clientData").cast("long").alias("elements"))
        .join(known, F.col("client_id") == F.col("_known"), "left_anti")
    )
    if closed.isEmpty():
        return closed
    messages = closed.select(F.col("client_id").alias("key"), F.lit(None).cast("string").alias("value"))
    messages.write.mode("errorifexists").option("ignoreNullFields", "false").json(messages_folder)
    replace_versioned_table(spark, table, table_root, stored.join(closed.select("client_id"), "client_id", "left_anti").select(*stored.columns))
    return closed
