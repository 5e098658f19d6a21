"""Clock repair and timestamp derivation on small invented rows."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerline.functions.clock import clock_seconds, repair_clock, transaction_timestamp

CASES = [
    ("1:2:3", "01:02:03", dt.datetime(2020, 12, 31, 1, 2, 3), dt.datetime(2020, 12, 31, 1, 2, 3)),
    (" 1 :\t2: 3 ", "01:02:03", dt.datetime(2020, 12, 31, 1, 2, 3), dt.datetime(2020, 12, 31, 1, 2, 3)),
    ("10:15:60", "10:16:00", dt.datetime(2020, 12, 31, 10, 16), dt.datetime(2020, 12, 31, 10, 16)),
    ("10:59:60", "11:00:00", dt.datetime(2020, 12, 31, 11, 0), dt.datetime(2020, 12, 31, 11, 0)),
    ("10:75:00", "11:15:00", dt.datetime(2020, 12, 31, 11, 15), dt.datetime(2020, 12, 31, 11, 15)),
    ("00:00:3661", "01:01:01", dt.datetime(2020, 12, 31, 1, 1, 1), dt.datetime(2020, 12, 31, 1, 1, 1)),
    ("23:59:60", "24:00:00", None, dt.datetime(2021, 1, 1)),
    ("99:59:60", "100:00:00", None, dt.datetime(2021, 1, 4, 4)),
    (None, None, None, None),
    ("", None, None, None),
    ("10:15", None, None, None),
    ("1:2:3:4", None, None, None),
    ("a:b:c", None, None, None),
    ("10:15:30.5", None, None, None),
    ("10:-1:00", None, None, None),
    ("+1:02:03", None, None, None),
    ("10:15:30\n", None, None, None),
    ("1234567890:0:0", None, None, None),
]


def test_clock_cases(spark):
    df = spark.createDataFrame([(c[0],) for c in CASES], "fulltime string")
    out = df.select(
        "fulltime",
        repair_clock("fulltime").alias("repaired"),
        transaction_timestamp(F.lit("2020-12-31"), "fulltime").alias("ts"),
        transaction_timestamp(F.lit("2020-12-31"), "fulltime", roll=True).alias("rolled"),
    ).collect()
    got = {r["fulltime"]: (r["repaired"], r["ts"], r["rolled"]) for r in out}
    for text, repaired, ts, rolled in CASES:
        assert got[text] == (repaired, ts, rolled), text


def test_invalid_dates_give_null_timestamps(spark):
    dates = ["2016-02-30", "2016-7-9", "2016/07/09", None, "", "2016-07-09 ", "2016-02-29"]
    df = spark.createDataFrame([(d,) for d in dates], "date string")
    got = {r["date"]: r["ts"] for r in df.select("date", transaction_timestamp("date", F.lit("1:0:0")).alias("ts")).collect()}
    assert got["2016-02-29"] == dt.datetime(2016, 2, 29, 1)
    assert all(v is None for k, v in got.items() if k != "2016-02-29")


def test_strict_clock_fails_on_malformed_text(spark):
    df = spark.createDataFrame([("10:15",)], "fulltime string")
    try:
        df.select(repair_clock("fulltime", strict=True)).collect()
    except Exception as error:
        assert "malformed clock" in str(error)
    else:
        raise AssertionError("strict repair accepted a malformed clock")


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 99), st.integers(0, 200), st.integers(0, 5000)), min_size=1, max_size=20))
def test_repair_preserves_seconds_and_is_idempotent(spark, parts):
    texts = [f"{h}:{m}:{s}" for h, m, s in parts]
    df = spark.createDataFrame([(t,) for t in texts], "fulltime string")
    once = df.select("fulltime", repair_clock("fulltime").alias("r"))
    rows = once.select(
        clock_seconds("fulltime").alias("before"),
        clock_seconds("r").alias("after"),
        F.col("r"),
        repair_clock("r").alias("twice"),
    ).collect()
    for row in rows:
        assert row["before"] == row["after"]
        assert row["r"] == row["twice"]
