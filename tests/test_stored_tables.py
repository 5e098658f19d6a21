"""Stored-table upserts on small invented rows: contents and idempotence."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from ledgerline.plans.stored_tables import (
    merge_client_extract,
    retract_closed_clients,
)
from ledgerline.schemas import CLIENTS_LAYOUT, nullable
from ledgerline.sinks.versioned import create_versioned_table


def _client(cid, city):
    # Made-up client row; only the id and city vary.
    return (cid, "A1", "F", None, 1, 1, 1990, 30, "s", "Ann", None, "Doe", "555", "e", "a1", None, city, "ST", "1", "7", None)


def test_merge_replaces_ids_and_is_idempotent(spark, scratch):
    schema = nullable(CLIENTS_LAYOUT)
    prior = spark.createDataFrame([_client("C1", "Old"), _client("C2", "Keep"), _client("C2", "Keep"), _client(None, "Null")], schema)
    current = spark.createDataFrame([_client("C1", "New"), _client("C1", "New"), _client("C3", "Added"), _client(None, "Skip")], schema)
    root = os.path.join(scratch, "clients")
    create_versioned_table(spark, "stored_clients_test", root, prior)
    once = merge_client_extract(spark, "stored_clients_test", root, current, os.path.join(scratch, "rejected"))
    got = sorted((r["client_id"] or "", r["city"]) for r in once.collect())
    assert got == [("", "Null"), ("C1", "New"), ("C2", "Keep"), ("C3", "Added")]
    twice = merge_client_extract(spark, "stored_clients_test", root, current, os.path.join(scratch, "rejected"))
    assert sorted(map(repr, twice.collect())) == sorted(map(repr, once.collect()))
    rejected = spark.read.schema(schema).parquet(os.path.join(scratch, "rejected")).collect()
    assert {r["city"] for r in rejected} == {"Skip"}


def test_closed_clients_are_retracted_once(spark, scratch):
    documents = [("C1", [1, 2]), ("C2", [3]), (None, [4]), ("C3", []), ("c1", [5])]
    create_versioned_table(spark, "retract_test", f"{scratch}/t", spark.createDataFrame(documents, "client_id string, clientData array<int>"))
    clients = spark.createDataFrame([("C1",), ("C1",), (None,), ("C9",)], "client_id string")
    closed = retract_closed_clients(spark, "retract_test", f"{scratch}/t", clients, f"{scratch}/messages")
    assert sorted(map(tuple, closed.collect())) == [("C2", 1), ("C3", 0), ("c1", 1)]
    assert {r["client_id"] for r in spark.read.table("retract_test").collect()} == {"C1", None}
    messages = spark.read.text(f"{scratch}/messages")
    assert sorted(r[0] for r in messages.collect()) == [f'{{"key":"{c}","value":null}}' for c in ("C2", "C3", "c1")]
    assert retract_closed_clients(spark, "retract_test", f"{scratch}/t", clients, f"{scratch}/more").count() == 0
    assert not os.path.exists(f"{scratch}/more")
