"""Join, collection and envelope semantics on small invented bank rows."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.documents import show_documents
from ledgerline.operators.messages import decode_event_messages, keyed_json_messages, legacy_event_messages
from ledgerline.plans.client_events import EventOptions, build_documents, client_events, show_events
from ledgerline.schemas import ACCOUNTS_LAYOUT, CLIENTS_LAYOUT, TRANSACTIONS_LAYOUT, nullable
from ledgerline.sources.tables import BankSources


def _client(cid, acc):
    # Invented client: only the key columns matter here.
    return (cid, acc, "F", None, 1, 1, 1990, 30, "000-00-0000", "Ann", None, "Doe", "555", "a@example.org",
            "1 Main St", None, "Town", "ST", "01234", "7", None)


def _account(aid, freq="MONTHLY"):
    return (aid, "3", freq, None, 2015, 1, 1, None)


def _tx(tid, acc, clock="10:00:00", date="2020-01-01"):
    return (1, tid, acc, "DEBIT", "CASH", 10.0, 5.0, None, None, None, 2020, 1, 1, None, clock, None, date)


@pytest.fixture(scope="module")
def cases(spark):
    accounts = [_account(a) for a in ["A1", "A2", "A3", "A4", "A4", "A5"]]
    transactions = [
        _tx("T1", "A1", "10:00:00"), _tx("T2", "A1", "09:00:00"), _tx("T3", "A3"), _tx("T4", "A4"),
        _tx("T5", "A5"), _tx("T6", "A9"), _tx("T7", None),
    ]
    clients = [
        _client("C1", "A1"), _client("C2", "A2"), _client("C3", "A9"), _client("C4", "A1"),
        _client("C5", None), _client("C6", "A2"), _client("C6", "A3"), _client("C7", "A4"),
        _client(None, "A2"), _client(None, "A3"),
    ]
    return BankSources(
        spark.createDataFrame(clients, nullable(CLIENTS_LAYOUT)),
        spark.createDataFrame(accounts, nullable(ACCOUNTS_LAYOUT)),
        spark.createDataFrame(transactions, nullable(TRANSACTIONS_LAYOUT)),
    )


def _elements(sources, options=EventOptions()):
    rows = show_documents(build_documents(sources, options)).collect()
    out = {}
    for r in rows:
        trans = r["transactionDetails"]["trans_id"] if r["transactionDetails"] else None
        out.setdefault(r["client_id"], []).append((r["pos"], trans, r["has_account"], r["has_transaction"]))
    return {k: [t[1:] for t in sorted(v)] for k, v in out.items()}


JOIN_PATHS = [
    EventOptions(),
    EventOptions(collect_by_account=True),
]


@pytest.mark.parametrize("options", JOIN_PATHS, ids=["joined-rows", "by-account"])
def test_join_cases(cases, options):
    got = _elements(cases, options)
    assert got["C1"] == [("T2", True, True), ("T1", True, True)]  # ordered by transaction time
    assert got["C2"] == [(None, True, False)]
    assert got["C3"] == [(None, False, False)]  # account row missing although T6 names it
    assert got["C4"] == [("T2", True, True), ("T1", True, True)]  # shared account
    assert got["C5"] == [(None, False, False)]  # null key matches nothing
    assert got["C6"] == [(None, True, False), ("T3", True, True)]
    assert got["C7"] == [("T4", True, True), ("T4", True, True)]  # duplicate account row
    assert got[None] == [(None, True, False), ("T3", True, True)]
    reached = {t for v in got.values() for t, _, _ in v}
    assert not reached & {"T5", "T6", "T7"}


def test_documents_do_not_depend_on_partitioning(cases, spark):
    base = build_documents(cases).collect()
    shuffled = BankSources(
        cases.clients.repartition(3), cases.accounts.repartition(2), cases.transactions.repartition(5).orderBy(F.rand(7))
    )
    again = build_documents(shuffled).collect()
    key = lambda r: (r["client_id"] is None, r["client_id"] or "")
    assert sorted(base, key=key) == sorted(again, key=key)


def test_one_event_per_client_with_unique_ids(cases):
    events = client_events(cases).cache()
    rows = events.select("client_id", "eventInfo").collect()
    assert len(rows) == 8
    ids = [r["eventInfo"]["eventID"] for r in rows]
    assert len(set(ids)) == len(ids)
    assert all(len(i) == 36 and i[14] == "4" and i[19] in "89ab" for i in ids)
    times = {r["eventInfo"]["eventDateTime"] for r in rows}
    assert len(times) == 1 and next(iter(times)).endswith("+0000")
    shown = show_events(events)
    assert shown.columns[:7] == [
        "client_id", "pos", "eventID", "eventType", "majorSchemaVersion", "minorSchemaVersion", "eventDateTime"
    ]
    events.unpersist()


def test_messages_omit_or_keep_nulls(cases):
    events = client_events(cases).where(F.col("client_id") == "C2")
    plain = json.loads(keyed_json_messages(events).collect()[0]["value"])
    full = json.loads(keyed_json_messages(events, keep_nulls=True).collect()[0]["value"])
    assert list(plain) == ["eventInfo", "client_id", "clientData"]
    assert "oldValue" not in plain["clientData"][0]["accountIdentifier"]
    assert "transactionDetails" not in plain["clientData"][0]
    assert full["clientData"][0]["accountIdentifier"]["oldValue"] is None
    assert full["clientData"][0]["transactionDetails"] is None


def test_decoded_messages_give_back_the_events(cases):
    decoded = decode_event_messages(keyed_json_messages(client_events(cases))).collect()
    assert len(decoded) == 8
    assert all(r["key"] == r["client_id"] and r["event_type"] == "client-events" for r in decoded)
    sizes = {r["key"]: r["elements"] for r in decoded}
    assert sizes["C6"] == 2 and sizes["C7"] == 2 and sizes[None] == 2


def test_legacy_format_is_positional_with_epoch_millis(cases, spark):
    docs = build_documents(cases).where(F.col("client_id") == "C1")
    value = json.loads(legacy_event_messages(docs, "old-label").collect()[0]["value"])
    assert list(value) == ["eventInfo", "client_id", "clientData"]
    assert value["eventInfo"][1] == "old-label" and len(value["eventInfo"]) == 5
    first = value["clientData"][0]
    assert first[0] == ["INSERT", "A1", None]
    assert first[1][1][4] == ["Ann", None, "Doe"]
    assert first[8][1][2] == 1577869200000  # 2020-01-01 09:00:00 UTC in epoch milliseconds


def test_legacy_format_encodes_old_dates_and_escapes_text(spark):
    import datetime as dt

    from ledgerline.operators.documents import ELEMENT_FIELDS
    from ledgerline.schemas import CLIENTS_LAYOUT, nullable

    # Made-up client born before 1970 with quotes in the name.
    row = list(_client("C9", None))
    row[3] = dt.date(1969, 12, 31)
    row[9] = 'Ann "A" O\'Neil'
    sources = BankSources(
        spark.createDataFrame([tuple(row)], nullable(CLIENTS_LAYOUT)),
        spark.createDataFrame([], nullable(ACCOUNTS_LAYOUT)),
        spark.createDataFrame([], nullable(TRANSACTIONS_LAYOUT)),
    )
    value = json.loads(legacy_event_messages(build_documents(sources), "old-label").collect()[0]["value"])
    element = value["clientData"][0]
    assert len(element) == len(ELEMENT_FIELDS)
    assert element[1][1][1] == -86400000  # 1969-12-31 in epoch milliseconds
    assert element[1][1][4][0] == 'Ann "A" O\'Neil'
    assert element[4] is None and element[8] is None
