"""Texts at the edges of the CSV readers and the message formats. All rows are made up for the tests."""

import os

from pyspark.sql import functions as F

from ledgerline.operators.messages import positional_json
from ledgerline.plans.client_events import client_events, write_events_json
from ledgerline.sources.csv_files import read_transactions_csv
from ledgerline.sources.landing import cell_count, file_validation_report
from ledgerline.sources.tables import read_bank_sources


def test_long_quoted_cells_are_counted(spark):
    rows = [('a,"' + "x,y" * 40_000 + '",b',), ('"he said ""no, no""",2',), ("plain,2,3",)]
    got = spark.createDataFrame(rows, "line string").select(cell_count(F.col("line"))).collect()
    assert [r[0] for r in got] == [3, 2, 3]


def test_line_separators_stay_in_positional_messages(spark):
    texts = ["a\u2028b", "c\u0085d", 'quote " and ] bracket', ""]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(F.from_json(F.concat(F.lit('{"t":'), positional_json(F.col("t"), df.schema["t"].dataType), F.lit("}")), "t string").t)
    assert [r[0] for r in got.collect()] == texts


def test_doubles_in_csv_files_are_decimal(spark, scratch):
    amounts = ["12f", "0x1p3", "NaN", "Infinity", "12.50", "-3e2", ""]
    with open(os.path.join(scratch, "t.csv"), "w") as f:
        f.write("header\n" + "".join(f"{i},T{i},A1,CREDIT,,{a},{a}\n" for i, a in enumerate(amounts)))
    got = read_transactions_csv(spark, scratch).orderBy("column_a").collect()
    assert [r.amount for r in got] == [r.balance for r in got] == [None, None, None, None, 12.5, -300.0, None]


def test_header_with_a_carriage_return_does_not_match(spark):
    header = "account_id,district_id,frequency,parseddate,year,month,day,date"
    rows = [(f"landing/accounts/load_date=2019-01-0{i}/a.csv", 1, line) for i, line in enumerate([header, header + "\r", "\ufeff" + header])]
    report = file_validation_report(spark.createDataFrame(rows, "file_path string, line_no int, line string"))
    assert [r.header_matches for r in report.orderBy("file_path").collect()] == [True, False, True]


def test_json_export_replaces_earlier_output_and_writes_nulls(spark, data_dir, scratch):
    sources = read_bank_sources(spark, os.path.join(data_dir, "sf0.001"))
    folder = os.path.join(scratch, "events")
    write_events_json(client_events(sources, event_id=F.lit("first")), folder)
    write_events_json(client_events(sources, event_id=F.lit("second")), folder)
    lines = [r.value for r in spark.read.text(folder).collect()]
    assert len(lines) == sources.clients.select("client_id").distinct().count()
    assert all('"second"' in x and '"first"' not in x and '"oldValue":null' in x for x in lines)
