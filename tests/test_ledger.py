"""Balance continuity and statements against a plain walk through each account's postings. The postings are made up for the tests."""

import random
from datetime import date, timedelta
from itertools import groupby

from ledgerline.functions.clock import transaction_timestamp
from ledgerline.operators.ledger import ADDING, SUBTRACTING, account_statements, balance_continuity


def sign(kind, operation):
    kind, operation = (kind or "").strip().upper(), (operation or "").strip().upper()
    by_type = {"CREDIT": 1, "DEBIT": -1, "CASH DEBIT": -1}.get(kind)
    return by_type or (1 if operation in ADDING else -1 if operation in SUBTRACTING else None)


def test_matches_a_plain_walk(spark):
    rng = random.Random(3)
    rows = []
    for i in range(400):
        kind = rng.choice(["CREDIT", "DEBIT", "cash debit ", None, "OTHER"])
        operation = rng.choice([*ADDING, *SUBTRACTING, None])
        day = rng.choice(["2018-01-31", "2018-02-01", "2018-02-28", "2018-06-15", "bad", None])
        clock = rng.choice(["1:2:3", "23:59:60", "10:00:00"])
        amount, balance = (rng.choice([None, 1.0, 2.0, 2.004]) for _ in range(2))
        rows.append((f"L{i:03}", rng.choice(["A1", "A1", "A2", None]), kind, operation, amount, balance, day, clock))
    rows += rows[:20]
    schema = "trans_id string, account_id string, type string, operation string, amount double, balance double, date string, fulltime string"
    ledger = spark.createDataFrame(rows, schema)
    times = {r[0]: r[1] for r in ledger.select("trans_id", transaction_timestamp("date", "fulltime", roll=True)).collect()}
    before, expected = {}, {}
    unique = [r for r in set(rows) if r[1] is not None]
    for r in sorted(unique, key=lambda r: (times[r[0]] is None, str(times[r[0]]), r[0])):
        trans, account, kind, operation, amount, balance, *_ = r
        s = sign(kind, operation)
        signed = None if s is None or amount is None else s * amount
        previous = before.get(account) if times[trans] is not None else None
        known = None not in (signed, previous, balance)
        expected[trans] = (signed, previous, abs(balance - previous - signed) <= 0.0050001 if known else None)
        if times[trans] is not None:
            before[account] = balance
    got = {r.trans_id: (r.signed_amount, r.previous_balance, r.follows) for r in balance_continuity(ledger).collect()}
    assert got == expected


def test_statements_match_a_plain_walk(spark):
    rng = random.Random(5)
    rows = []
    for i in range(300):
        day = (date(2018, 1, 25) + timedelta(days=rng.randrange(70))).isoformat() if rng.random() < 0.95 else None
        kind = rng.choice(["CREDIT", "DEBIT", "OTHER"])
        account = rng.choice(["A1", "A1", "A2", "A3", None])
        rows.append((f"L{i:03}", account, kind, None, rng.choice([None, 1.0, 2.5]), rng.choice([None, 7.0, float(i)]), day, "10:00:00"))
    schema = "trans_id string, account_id string, type string, operation string, amount double, balance double, date string, fulltime string"
    plans = [
        ("A1", " monthly  issuance"), ("A1", "Weekly\tIssuance "), ("A1", "MONTHLY ISSUANCE"), ("A2", "issuance after transaction"),
        ("A3", None), ("A3", "YEARLY"), (None, "MONTHLY ISSUANCE"), ("A4", "WEEKLY ISSUANCE"),
    ]

    def month(r):
        first = date.fromisoformat(r[6]).replace(day=1)
        return first, (first + timedelta(days=31)).replace(day=1) - timedelta(days=1)

    def week(r):
        first = date.fromisoformat(r[6])
        first -= timedelta(days=first.weekday())
        return first, first + timedelta(days=6)

    expected = set()
    for account, schedule, period in (
        ("A1", "MONTHLY ISSUANCE", month),
        ("A1", "WEEKLY ISSUANCE", week),
        ("A2", "ISSUANCE AFTER TRANSACTION", lambda r: (date.fromisoformat(r[6]), date.fromisoformat(r[6]), r[0])),
    ):
        own = sorted((r for r in rows if r[1] == account and r[6]), key=lambda r: (r[6], r[0]))
        opening = None
        for n, (span, found) in enumerate(groupby(own, key=period), 1):
            found = list(found)
            credits, debits = (float(sum(r[4] or 0 for r in found if r[2] == kind)) for kind in ("CREDIT", "DEBIT"))
            expected.add((account, schedule, n, span[0], span[1], len(found), credits, debits, opening, found[-1][5]))
            opening = found[-1][5]
    got = account_statements(
        spark.createDataFrame(rows + rows[:20], schema), spark.createDataFrame(plans, "account_id string, frequency string")
    ).collect()
    assert len(got) == len(expected)
    assert {tuple(r) for r in got} == expected
