"""Laws of the jobs whose ids and times are random, checked by exact round trips."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ledgerline import jobs
from ledgerline.operators.messages import parse_event_messages
from tests.compare import rows_of
from tests.test_reports import _components

EVENT_FIELDS = ["eventID", "eventType", "majorSchemaVersion", "minorSchemaVersion", "eventDateTime"]


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def documents(spark, folder):
    return rows_of(jobs.collect_client_documents(spark, folder).toArrow())


@pytest.mark.parametrize("name", ["client_events", "client_events_json_export", "save_events_table", "event_envelope"])
def test_event_rows_are_documents_with_one_header_per_client(spark, folder, documents, name):
    rows = getattr(jobs, name)(spark, folder).cache()
    assert rows.columns[2:7] == EVENT_FIELDS
    assert rows_of(rows.drop(*EVENT_FIELDS).toArrow()) == documents
    headers = rows.groupBy("client_id").agg(F.countDistinct(*EVENT_FIELDS).alias("n"), F.first("eventID").alias("id"))
    assert headers.where(F.col("n") != 1).count() == 0
    assert headers.select("id").distinct().count() == headers.count()
    assert rows.select("eventType", "majorSchemaVersion", "minorSchemaVersion").distinct().collect() == [
        ("client-events", 1, 0)
    ]
    assert rows.select("eventDateTime").distinct().count() == 1
    rows.unpersist()


def test_multi_sink_laws(spark, folder):
    rows = jobs.client_events_multi_sink(spark, folder).collect()
    assert rows and all(r["file_event_id"] == r["message_event_id"] for r in rows)
    assert all(r["file_event_time"] == r["message_event_time"] for r in rows)
    assert len({r["file_event_time"] for r in rows}) == 1
    assert len({r["file_event_id"] for r in rows}) == len(rows)


@pytest.mark.parametrize("keep_nulls", [False, True])
def test_messages_parse_back_to_the_documents(spark, folder, documents, keep_nulls):
    from ledgerline.operators.documents import show_documents

    make = jobs.keyed_json_messages_with_nulls if keep_nulls else jobs.keyed_json_messages_rows
    parsed = parse_event_messages(make(spark, folder)).select(
        F.col("event.client_id").alias("client_id"), F.col("event.clientData").alias("clientData"), "key"
    )
    assert parsed.where(~F.col("key").eqNullSafe(F.col("client_id"))).count() == 0
    assert rows_of(show_documents(parsed.drop("key")).toArrow()) == documents


def test_event_size_profile_matches_messages(spark, folder):
    profile = {r["client_id"]: r for r in jobs.event_size_profile(spark, folder).collect()}
    elements = {}
    for r in jobs.collect_client_documents(spark, folder).collect():
        e = elements.setdefault(r["client_id"], [0, 0, set()])
        e[0] += 1
        e[1] += int(r["has_transaction"])
        if r["accountIdentifier"] is not None:
            e[2].add(r["accountIdentifier"])
    assert set(profile) == set(elements)
    for client, (n, tx, accounts) in elements.items():
        p = profile[client]
        assert (p["elements"], p["transactions"], p["accounts"]) == (n, tx, len(accounts))
    sizes = [len(r["value"].encode("utf-8")) for r in jobs.keyed_json_messages_rows(spark, folder).collect()]
    assert sorted(sizes) == sorted(p["message_bytes"] for p in profile.values())


def test_oversized_events_with_a_low_limit(spark, folder):
    profile = jobs.event_size_profile(spark, folder).collect()
    limit = sorted(p["message_bytes"] for p in profile)[len(profile) // 2]
    over = {r["client_id"] for r in jobs.oversized_events(spark, folder, limit).collect()}
    clear = {p["client_id"] for p in profile if p["message_bytes"] > limit * 1.02}
    unclear = {p["client_id"] for p in profile if p["message_bytes"] > limit * 0.98}
    assert clear <= over <= unclear


def test_households_on_the_tables(spark, folder):
    from ledgerline.sources.tables import read_table

    pairs = [tuple(r) for r in read_table(spark, folder, "bank_clients").select("client_id", "acc_id").collect()]
    got = {r["client_id"]: (r["group_id"], r["group_size"]) for r in jobs.shared_account_groups(spark, folder).collect()}
    assert got == _components([p for p in pairs if p[0] is not None])


def test_document_sizes_equal_document_lengths(spark, folder):
    from ledgerline.plans.client_events import build_documents, document_sizes
    from ledgerline.sources.tables import read_bank_sources

    sources = read_bank_sources(spark, folder)
    counted = {r["client_id"]: r["n"] for r in document_sizes(sources).collect()}
    built = {r["client_id"]: r["n"] for r in build_documents(sources).select("client_id", F.size("clientData").alias("n")).collect()}
    assert counted == built


def test_size_quantiles_are_within_rank_bounds(spark, folder):
    sizes = sorted(r["n"] for r in jobs.collect_client_documents(spark, folder).groupBy("client_id").count().withColumnRenamed("count", "n").collect())
    quantiles = {r["quantile"]: r["elements"] for r in jobs.event_size_quantiles_approx(spark, folder).collect()}
    assert quantiles[1.0] == sizes[-1]
    for q in (0.5, 0.9, 0.99):
        ranks = [i + 1 for i, s in enumerate(sizes) if s == quantiles[q]]
        assert any(abs(r - q * len(sizes)) <= 0.01 * len(sizes) + 1 for r in ranks)
