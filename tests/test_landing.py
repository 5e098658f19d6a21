"""Landed CSV lines and files: validation, quarantine, typed loading, scans."""

from __future__ import annotations

import os

from ledgerline.schemas import TRANSACTIONS_LAYOUT, layout_columns
from ledgerline.sources.csv_files import read_accounts_csv, read_transactions_csv
from ledgerline.sources.landing import file_validation_report, split_landed_transactions

TX_HEADER = ",".join(layout_columns(TRANSACTIONS_LAYOUT))
GOOD = "1,T1,A1,DEBIT,CASH,10.5,20,HOUSEHOLD,AB,123,2020,1,2,2020-01-02,10:15:60,2020-01-02 10:15:59,2020-01-02"


def _lines(spark, path, lines):
    # Made-up landed file lines for the test.
    return spark.createDataFrame([(path, i + 1, line) for i, line in enumerate(lines)], "file_path string, line_no int, line string")


def test_quarantine_reasons_and_typed_rows(spark):
    path = "landing/transactions/load_date=2020-01-03/part-0.csv"
    lines = [
        TX_HEADER,
        GOOD,
        GOOD + "\r",
        "",
        "\r",
        "2,T2,A1,DEBIT",
        GOOD.replace("1,T1,A1", "3,,A1"),
        GOOD.replace("1,T1,A1", "x,T3,A1"),
        GOOD.replace("2020-01-02 10:15:59", "2020-01-02 10:15:60"),
        GOOD.replace(",2020-01-02,10:15:60", ",2020-02-30,10:15:60"),
        GOOD.replace("HOUSEHOLD", '"HOUSE, ""HOLD"""'),
        GOOD + ",extra",
    ]
    typed, quarantined = split_landed_transactions(_lines(spark, path, lines))
    reasons = {r["line_no"]: r["reason"] for r in quarantined.collect()}
    assert reasons == {6: "cell_count", 7: "null_key", 8: "bad_value", 9: "bad_value", 10: "bad_value", 12: "cell_count"}
    loaded = {r["line_no"]: r for r in typed.collect()}
    assert sorted(loaded) == [2, 3, 11]
    assert loaded[2]["amount"] == 10.5 and loaded[2]["fulltime"] == "10:15:60"
    assert str(loaded[2]["fulldatewithtime"]) == "2020-01-02 10:15:59"
    assert loaded[11]["k_symbol"] == 'HOUSE, "HOLD"'
    # Data lines split exactly into loaded and quarantined ones.
    assert len(loaded) + len(reasons) == 9


def test_file_validation_report(spark):
    accounts = _lines(
        spark,
        "landing/accounts/load_date=2020-01-03/a.csv",
        ["﻿account_id,district_id,frequency,parseddate,year,month,day,date", "A1,1,M,2020-01-01,2020,1,1,2020-01-01",
         "A1,1,M,2020-01-01,2020,1,1,2020-01-01", "", "A2,1"],
    )
    tx = _lines(spark, "landing/transactions/load_date=2020-01-03/t.csv", ["Column_A," + TX_HEADER[9:], GOOD])
    report = {r["file_path"]: r for r in file_validation_report(accounts.unionByName(tx)).collect()}
    a = report["landing/accounts/load_date=2020-01-03/a.csv"]
    assert (a["source"], a["header_matches"], a["data_lines"], a["blank_lines"], a["bad_cell_count"], a["repeated_lines"]) == (
        "accounts", True, 3, 1, 1, 1)
    t = report["landing/transactions/load_date=2020-01-03/t.csv"]
    assert (t["source"], t["header_matches"], t["data_lines"]) == ("transactions", False, 1)


def test_csv_scan_binds_by_position(spark, scratch):
    folder = os.path.join(scratch, "accounts")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.csv"), "w", newline="") as f:
        f.write("ID,whatever,x,y,z,u,v,w\r\n")
        f.write("007,1,M,2020-02-30,x,1,1,2020-01-01,extra\r\n")
        f.write("\r\n")
        f.write(",2,W\r\n")
    rows = read_accounts_csv(spark, folder).collect()
    assert len(rows) == 2
    first = [r for r in rows if r["account_id"] == "007"][0]
    assert first["parseddate"] is None and first["year"] is None and str(first["date"]) == "2020-01-01"
    second = [r for r in rows if r["account_id"] is None][0]
    assert second["district_id"] == "2" and second["date"] is None


def test_transaction_scan_nulls_second_sixty(spark, scratch):
    path = os.path.join(scratch, "t.csv")
    with open(path, "w") as f:
        f.write(TX_HEADER + "\n")
        f.write(GOOD.replace("2020-01-02 10:15:59", "2020-01-02 10:15:60") + "\n")
    row = read_transactions_csv(spark, path).collect()[0]
    assert row["fulldatewithtime"] is None and row["fulltime"] == "10:15:60"


def _brute_force_reason(cells):
    import datetime as dt
    import re

    if len(cells) != 17:
        return "cell_count"
    if any(cells[i] == "" for i in (0, 1, 2)):
        return "null_key"

    def bad_int(c):
        return c != "" and not re.fullmatch(r"[+-]?[0-9]+", c)

    def bad_dec(c):
        return c != "" and not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", c)

    def bad_fmt(c, pattern, fmt):
        if c == "":
            return False
        if not re.fullmatch(pattern, c):
            return True
        try:
            dt.datetime.strptime(c, fmt)
            return False
        except ValueError:
            return True

    if any(bad_int(cells[i]) for i in (0, 10, 11, 12)) or any(bad_dec(cells[i]) for i in (5, 6)):
        return "bad_value"
    if bad_fmt(cells[13], r"[0-9]{4}-[0-9]{2}-[0-9]{2}", "%Y-%m-%d"):
        return "bad_value"
    if bad_fmt(cells[15], r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", "%Y-%m-%d %H:%M:%S"):
        return "bad_value"
    return None


def test_landing_split_matches_brute_force(spark, data_dir):
    import csv
    import io

    from ledgerline.sources.tables import read_table

    lines = read_table(spark, os.path.join(data_dir, "sf0.01"), "landing_lines")
    typed, quarantined = split_landed_transactions(lines)
    expected_reasons, expected_loaded = {}, {}
    for r in lines.where(lines.file_path.contains("/transactions/")).collect():
        body = r["line"][:-1] if r["line"].endswith("\r") else r["line"]
        if r["line_no"] == 1 or body == "":
            continue
        cells = next(csv.reader(io.StringIO(body)))
        reason = _brute_force_reason(cells)
        key = (r["file_path"], r["line_no"])
        if reason:
            expected_reasons[key] = reason
        else:
            expected_loaded[key] = (cells[1], cells[14] or None, cells[16] or None)
    got_reasons = {(r["file_path"], r["line_no"]): r["reason"] for r in quarantined.collect()}
    got_loaded = {(r["file_path"], r["line_no"]): (r["trans_id"], r["fulltime"], r["date"]) for r in typed.collect()}
    assert got_reasons == expected_reasons and expected_reasons
    assert got_loaded == expected_loaded
