"""Events and documents at rest and in shuffles: small files, bare values, few wide rows moved."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import functions as F
from ledgerline.operators.documents import collect_client_documents
from ledgerline.plans import client_events as plan
from ledgerline.plans.client_events import build_documents, client_events, joined_rows, publish_once
from ledgerline.plans.stored_tables import upserted_documents
from ledgerline.sources.tables import BankSources, read_bank_sources


def test_events_and_messages_take_little_disk(spark, data_dir, scratch):
    events = client_events(read_bank_sources(spark, os.path.join(data_dir, "sf0.001")))
    written, messages = publish_once(spark, events, f"{scratch}/events", f"{scratch}/messages")
    text = messages.selectExpr("sum(octet_length(value))").first()[0]
    for folder in ("events", "messages"):
        parts = list(Path(scratch, folder).glob("part-*"))
        assert parts and sum(p.stat().st_size for p in parts) < text / 5
    assert written.count() == messages.count() == events.count()


def test_elements_are_collected_without_change_records(spark, data_dir):
    rows = joined_rows(read_bank_sources(spark, os.path.join(data_dir, "sf0.001")))
    plan = collect_client_documents(rows)._jdf.queryExecution().executedPlan().toString()
    collected = [line for line in plan.splitlines() if "collect_list(" in line]
    assert collected and not any("oldValue" in line for line in collected)


def test_few_keys_are_broadcast_to_stored_documents(spark, data_dir, scratch):
    documents = build_documents(read_bank_sources(spark, os.path.join(data_dir, "sf0.001")))
    documents.write.parquet(f"{scratch}/stored")
    merged = upserted_documents(spark.read.parquet(f"{scratch}/stored"), documents)
    joins = [line for line in merged._jdf.queryExecution().executedPlan().toString().splitlines() if "Join" in line and "_run_client" in line]
    assert joins and all("BroadcastHashJoin" in line for line in joins)


def test_transactions_find_their_holders_without_a_shuffle(spark, data_dir):
    documents = build_documents(read_bank_sources(spark, os.path.join(data_dir, "sf0.001")))
    plan = documents._jdf.queryExecution().executedPlan().toString().splitlines()
    joins = [line for line in plan if "Join" in line and "_tx_account_id" in line and "Inner" in line]
    assert joins and all("BroadcastHashJoin" in line for line in joins)
    # Neither do they carry their client's sections to its document.
    collected = [line for line in plan if "collect_list(_transaction" in line]
    assert collected and not any("collect_list(_element" in line for line in plan)


def test_repeated_and_null_rows_give_the_elements_of_the_joined_rows(spark, data_dir):
    """Every client and account row comes twice; some have no client id, account or transaction."""
    given = read_bank_sources(spark, os.path.join(data_dir, "sf0.001"))
    clients = given.clients.withColumn("client_id", F.when(F.crc32(F.col("client_id").cast("binary")) % 3 > 0, F.col("client_id")))
    unknown = given.clients.withColumn("acc_id", F.lit(None).cast("string"))
    transactions = given.transactions.where(F.crc32(F.col("account_id").cast("binary")) % 3 > 0)
    sources = BankSources(clients.union(clients).union(unknown), given.accounts.union(given.accounts), transactions)
    joined = joined_rows(sources)
    in_order = lambda documents: sorted(map(repr, documents.collect()))
    assert in_order(build_documents(sources)) == in_order(collect_client_documents(joined))
    added = collect_client_documents(joined.where("has_transaction"))
    assert in_order(build_documents(sources, only_transactions=True)) == in_order(added)


def test_more_rows_are_collected_by_more_tasks(spark, data_dir, monkeypatch):
    """However many transactions there are, a task holds about as many; here 500 of 14,000."""
    monkeypatch.setattr(plan, "ROWS_PER_TASK", 500)
    documents = build_documents(read_bank_sources(spark, os.path.join(data_dir, "sf0.01")))
    assert documents.select(F.spark_partition_id()).distinct().count() > 16
