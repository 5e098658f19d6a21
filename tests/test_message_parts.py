"""Events in messages of limited size: nothing lost, nothing too large, no needless parts."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from ledgerline import jobs
from ledgerline.operators.message_parts import join_event_parts, split_event_messages
from ledgerline.plans.client_events import client_events
from ledgerline.sources.tables import read_bank_sources
from tests.compare import rows_of


@pytest.mark.parametrize("limit", [2500, 60_000])
def test_parts_obey_the_limit_and_join_to_the_events(spark, data_dir, scratch, limit):
    sources = read_bank_sources(spark, os.path.join(data_dir, "sf0.001"))
    client_events(sources).write.parquet(f"{scratch}/events")  # the ids are drawn once
    events = spark.read.parquet(f"{scratch}/events")
    messages = split_event_messages(events, limit).cache()
    by_event = {}
    for key, value in messages.collect():
        message = json.loads(value)
        assert message.get("client_id") == key
        assert len(value.encode()) <= limit or len(message["clientData"]) == 1
        by_event.setdefault(message["eventInfo"]["eventID"], {})[message["part"]] = (len(value.encode()), message["parts"])
    assert len(by_event) == events.count()
    for parts in by_event.values():
        assert sorted(parts) == list(range(len(parts))) and {n for _, n in parts.values()} == {len(parts)}
        assert all(parts[i][0] + parts[i + 1][0] > limit for i in range(len(parts) - 1))
    assert max(map(len, by_event.values())) > 1
    # In any order, and with messages delivered twice.
    joined = join_event_parts(messages.union(messages.limit(20)).orderBy(F.rand(3)))
    whole = lambda df: {r["eventInfo"]["eventID"]: (r["client_id"], r["clientData"]) for r in df.collect()}
    assert whole(joined) == whole(events)
    lost = messages.where(F.get_json_object("value", "$.part") != "1")
    assert set(whole(join_event_parts(lost))) == {event for event, parts in by_event.items() if len(parts) == 1}
    messages.unpersist()


def test_rows_are_the_documents_with_their_messages(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    rows = jobs.split_client_events(spark, folder, limit_bytes=100_000).cache()
    own = ["eventID", "part", "parts", "message_bytes"]
    assert rows.columns[-4:] == own
    assert rows_of(rows.drop(*own).toArrow()) == rows_of(jobs.collect_client_documents(spark, folder).toArrow())
    in_order = rows.groupBy("client_id", "part").agg(F.min("pos").alias("first"), F.max("pos").alias("last"), F.count("*").alias("n"))
    assert in_order.where(F.col("last") - F.col("first") + 1 != F.col("n")).isEmpty()
    rows.unpersist()
