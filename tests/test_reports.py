"""Reports checked against brute-force computations on small data."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.changes import changed_client_documents, client_change_records, documents_differ
from ledgerline.operators.households import client_households
from ledgerline.operators.profiling import busiest_accounts_approx, distinct_keys_approx, document_size_quantiles
from ledgerline.plans.client_events import build_documents
from ledgerline.sources.tables import read_bank_sources, read_table


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_changed_documents_equal_full_rebuild(spark, small, odd):
    for folder in (small, odd):
        sources = read_bank_sources(spark, folder)
        prior = read_table(spark, folder, "bank_clients_prior")
        fast = {(r[0], r[1]) for r in changed_client_documents(prior, sources.clients).collect()}
        slow = {
            (r[0], r[1])
            for r in documents_differ(
                build_documents(sources.with_clients(prior)), build_documents(sources)
            ).collect()
        }
        assert fast == slow and fast


def test_change_records(spark):
    cols = "client_id string, acc_id string, sex string, fulldate date, day int, month int, year int, age int, " \
           "social string, first string, middle string, last string, phone string, email string, address_1 string, " \
           "address_2 string, city string, state string, zipcode string, district_id string, date date"

    def row(cid, acc, city="Town", email="a@x", day=1):
        # Made-up client rows for the test.
        return (cid, acc, "F", None, day, 1, 1990, 30, "s", "Ann", None, "Doe", "555", email, "1 Main", None, city, "ST", "1", "7", None)

    prior = spark.createDataFrame(
        [row("C1", "A1"), row("C2", "A2"), row("C3", None), row("C4", "A4"), row("C5", "A5"), row("C5", "A5", day=2), row("C6", "A6")], cols)
    current = spark.createDataFrame(
        [row("C1", "A1"), row("C1", "A1"), row("C2", "A2", city="Elsewhere"), row("C3", None, email="b@x"),
         row("C7", "A7"), row("C5", "A5"), row("C6", "A6"), row(None, "A8")], cols)
    out = {(r["client_id"], r["acc_id"]): r for r in client_change_records(prior, current).collect()}
    assert set(out) == {("C2", "A2"), ("C3", None), ("C4", "A4"), ("C5", "A5"), ("C7", "A7")}
    assert out[("C2", "A2")]["operation"] == "UPDATE"
    assert out[("C2", "A2")]["addressDetails"]["newValue"]["city"] == "Elsewhere"
    assert out[("C2", "A2")]["addressDetails"]["oldValue"]["city"] == "Town"
    assert out[("C2", "A2")]["contactDetails"] is None and out[("C2", "A2")]["personalDetails"] is None
    assert out[("C3", None)]["contactDetails"]["operation"] == "UPDATE"
    assert out[("C4", "A4")]["operation"] == "DELETE" and out[("C4", "A4")]["personalDetails"]["newValue"] is None
    assert out[("C5", "A5")]["operation"] == "CONFLICT" and out[("C5", "A5")]["addressDetails"] is None
    assert out[("C7", "A7")]["operation"] == "INSERT" and out[("C7", "A7")]["addressDetails"]["oldValue"] is None


def _components(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for client, account in pairs:
        find(client)
        if account is not None:
            parent[find(("acct", account))] = find(client)
    groups = {}
    for node in list(parent):
        if not isinstance(node, tuple):
            groups.setdefault(find(node), []).append(node)
    return {c: (min(g), len(g)) for g in groups.values() for c in g}


def test_households_match_union_find(spark):
    # Made-up chains: C1-A1-C2-A2-C3, C4 alone, C5 with a null account, C9-A9-C8.
    pairs = [("C1", "A1"), ("C2", "A1"), ("C2", "A2"), ("C3", "A2"), ("C4", "A4"), ("C5", None), ("C9", "A9"),
             ("C8", "A9"), ("C3", "A2"), (None, "A1")]
    clients = spark.createDataFrame(pairs, "client_id string, acc_id string")
    got = {r["client_id"]: (r["group_id"], r["group_size"]) for r in client_households(clients).collect()}
    assert got == _components([p for p in pairs if p[0] is not None])


def test_join_paths_give_the_same_documents(spark, small):
    from ledgerline.plans.client_events import EventOptions

    sources = read_bank_sources(spark, small)
    plain = build_documents(sources).collect()
    by_account = build_documents(sources, EventOptions(collect_by_account=True)).collect()
    key = lambda r: (r["client_id"] is None, r["client_id"] or "")
    assert sorted(plain, key=key) == sorted(by_account, key=key)


def test_households_on_a_random_graph(spark):
    import random

    rng = random.Random(11)
    # Made-up holdings: 400 clients over 300 accounts, some with two accounts.
    pairs = [(f"C{rng.randrange(400):03d}", f"A{rng.randrange(300):03d}") for _ in range(500)]
    clients = spark.createDataFrame(pairs, "client_id string, acc_id string")
    got = {r["client_id"]: (r["group_id"], r["group_size"]) for r in client_households(clients).collect()}
    assert got == _components(pairs)


def test_households_on_a_long_chain(spark):
    # Made-up chain: client i shares account i with client i+1, ids out of order.
    n = 300
    ids = [f"C{(i * 7919) % 1000:04d}" for i in range(n)]
    pairs = [(ids[i], f"A{i}") for i in range(n - 1)] + [(ids[i + 1], f"A{i}") for i in range(n - 1)]
    clients = spark.createDataFrame(pairs, "client_id string, acc_id string").repartition(5)
    got = client_households(clients, max_rounds=20).collect()
    assert len(got) == n
    assert {r["group_id"] for r in got} == {min(ids)} and {r["group_size"] for r in got} == {n}


def test_heavy_hitters_bounds(spark, small):
    tx = read_table(spark, small, "bank_transactions")
    n = tx.count()
    exact = {r[0]: r[1] for r in tx.where(F.col("account_id").isNotNull()).groupBy("account_id").count().collect()}
    got = {r["account_id"]: r["est_rows"] for r in busiest_accounts_approx(tx.repartition(7), 0.01).collect()}
    for account, rows in exact.items():
        if rows >= 0.01 * n:
            assert account in got
        if rows < 0.005 * n:
            assert account not in got
    for account, est in got.items():
        assert abs(est - exact[account]) <= 0.005 * n


def test_approximate_distincts_and_quantiles(spark, small):
    sources = read_bank_sources(spark, small)
    est = {(r[0], r[1]): r[2] for r in distinct_keys_approx({("t", "trans_id"): sources.transactions}).collect()}
    exact = sources.transactions.select("trans_id").distinct().where(F.col("trans_id").isNotNull()).count()
    assert abs(est[("t", "trans_id")] - exact) <= 0.05 * exact
    docs = build_documents(sources).cache()
    sizes = sorted(r[0] for r in docs.select(F.size("clientData")).collect())
    quantiles = {r["quantile"]: r["elements"] for r in document_size_quantiles(docs).collect()}
    assert quantiles[1.0] == sizes[-1]
    for q in (0.5, 0.9, 0.99):
        ranks = [i + 1 for i, s in enumerate(sizes) if s == quantiles[q]]
        target = q * len(sizes)
        assert any(abs(r - target) <= 0.01 * len(sizes) + 1 for r in ranks)
    docs.unpersist()
    assert Counter(sizes)
