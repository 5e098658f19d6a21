"""Documents on generated tables against a brute-force build in plain Python."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerline.operators.documents import show_documents
from ledgerline.plans.client_events import EventOptions, build_documents
from ledgerline.schemas import ACCOUNTS_LAYOUT, CLIENTS_LAYOUT, TRANSACTIONS_LAYOUT, nullable
from ledgerline.sources.tables import BankSources

CLOCK = re.compile(r"[ \t]*([0-9]{1,9})[ \t]*:[ \t]*([0-9]{1,9})[ \t]*:[ \t]*([0-9]{1,9})[ \t]*")

ids = st.sampled_from(["A1", "A2", "A3", None])
clients_ids = st.sampled_from(["C1", "C2", "C3", None])
clocks = st.sampled_from(["10:15:60", "1:2:3", "23:59:60", "bad", None, "00:00:3661", "09:00:00"])
dates = st.sampled_from(["2020-01-01", "2020-1-1", "2020-02-30", None, "2019-12-31"])
small_text = st.sampled_from(["x", "y", None, ""])


def _client(cid, acc, first):
    # Made-up client row; only keys and one name vary.
    return (cid, acc, "F", dt.date(1980, 1, 1), 1, 1, 1980, 40, "s", first, None, "Doe", "555", "e", "a1", None,
            "c", "ST", "01", "7", dt.date(2010, 1, 1))


def _account(aid, freq):
    return (aid, "3", freq, dt.date(2015, 1, 2), 2015, 1, 2, dt.date(2015, 1, 1))


def _tx(n, acc, clock, date, amount):
    return (n, f"T{n % 3}", acc, "DEBIT", "CASH", amount, 1.0, None, None, None, 2020, 1, 1, None, clock, None, date)


tables = st.tuples(
    st.lists(st.tuples(clients_ids, ids, small_text), max_size=6),
    st.lists(st.tuples(ids, small_text), max_size=5),
    st.lists(st.tuples(ids, clocks, dates, st.sampled_from([1.0, 2.5, None])), max_size=8),
)


def _repaired_and_ts(clock, date):
    m = CLOCK.fullmatch(clock) if clock is not None else None
    if not m:
        return None, None
    h, mi, s = (int(x) for x in m.groups())
    total = h * 3600 + mi * 60 + s
    text = f"{total // 3600:02d}:{(total % 3600) // 60:02d}:{total % 60:02d}"
    day = None
    if date is not None and re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", date):
        try:
            day = dt.datetime.strptime(date, "%Y-%m-%d")
        except ValueError:
            day = None
    ts = day + dt.timedelta(seconds=total) if day is not None and total < 86400 else None
    return text, ts


def _rec(value):
    return ("INSERT", value, None)


def _order(value):
    """Spark's ascending order with nulls first at every level."""
    if value is None:
        return (0,)
    if isinstance(value, tuple):
        return (1, tuple(_order(v) for v in value))
    return (1, value)


def _brute_force(clients, accounts, transactions):
    docs = {}
    for c in clients:
        cid, acc = c[0], c[1]
        personal = (c[2], c[3], c[7], c[8], (c[9], c[10], c[11]))
        contact = (c[12], c[13])
        address = (c[14], c[15], c[16], c[17], c[18], c[19])
        head = (_rec(acc), _rec(personal), _rec(contact), _rec(address))
        matches = [a for a in accounts if acc is not None and a[0] == acc]
        elements = []
        if not matches:
            elements.append(head + (None,) * 5)
        for a in matches:
            account_part = (_rec(a[2]), _rec(a[7]))
            txs = [t for t in transactions if t[2] is not None and t[2] == a[0]]
            if not txs:
                elements.append(head + account_part + (None,) * 3)
            for t in txs:
                repaired, ts = _repaired_and_ts(t[14], t[16])
                elements.append(
                    head
                    + account_part
                    + (_rec((t[2], t[6], t[8])), _rec((t[1], t[3], t[4], t[5], t[7])), _rec((repaired, t[16], ts)))
                )
        docs.setdefault(cid, []).extend(elements)
    out = {}
    for cid, elements in docs.items():
        def key(e):
            ts = e[8][1][2] if e[8] is not None else None
            trans = e[7][1][0] if e[7] is not None else None
            return (_order(e[0][1]), _order(ts), _order(trans), _order(e))

        out[cid] = sorted(elements, key=key)
    return out


def _shown(element_rows):
    out = {}
    for r in sorted(element_rows, key=lambda r: r["pos"]):
        e = []
        for name in ("accountIdentifier", "personalDetails", "contactDetails", "addressDetails", "frequency",
                     "parsedDate", "accountInformation", "transactionDetails", "transactionTime"):
            v = r[name]
            if name in ("frequency", "parsedDate") and not r["has_account"]:
                e.append(None)
            elif name in ("accountInformation", "transactionDetails", "transactionTime") and not r["has_transaction"]:
                e.append(None)
            else:
                e.append(_rec(_plain(v)))
        out.setdefault(r["client_id"], []).append(tuple(e))
    return out


def _plain(v):
    if hasattr(v, "asDict"):
        return tuple(_plain(x) for x in v)
    return v


@settings(max_examples=18, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(tables, st.sampled_from(["plain", "by_account"]))
def test_documents_match_brute_force(spark, data, plan):
    raw_clients, raw_accounts, raw_tx = data
    clients = [_client(cid, acc, first) for cid, acc, first in raw_clients]
    accounts = [_account(aid, freq) for aid, freq in raw_accounts]
    transactions = [_tx(i, acc, clock, date, amount) for i, (acc, clock, date, amount) in enumerate(raw_tx)]
    sources = BankSources(
        spark.createDataFrame(clients, nullable(CLIENTS_LAYOUT)),
        spark.createDataFrame(accounts, nullable(ACCOUNTS_LAYOUT)),
        spark.createDataFrame(transactions, nullable(TRANSACTIONS_LAYOUT)),
    )
    options = {
        "plain": EventOptions(),
        "by_account": EventOptions(collect_by_account=True),
    }[plan]
    got = _shown(show_documents(build_documents(sources, options)).collect())
    assert got == _brute_force(clients, accounts, transactions)
