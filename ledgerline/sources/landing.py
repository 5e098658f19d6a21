"""Validation and typed loading of landed CSV lines.

Landed files arrive as rows of ``(file_path, line_no, line)``: the raw text of
each line, so malformed lines can be set aside with a reason instead of being
silently nulled by a CSV reader. Each file's first line is its header. A data
line is any later line that is not blank once a trailing carriage return is
removed.

Splitting respects double-quote quoting with doubled quotes inside (Spark's
own CSV parser via ``from_csv``); cell counting removes quoted sections and
counts the remaining commas. Everything is a column expression, so lines are
validated in parallel wherever they sit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DoubleType, IntegerType, StringType, StructType, TimestampType

from ledgerline.functions.clock import business_day, day_at_seconds, repair_clock, transaction_timestamp
from ledgerline.schemas import LAYOUTS, TRANSACTIONS_LAYOUT, layout_columns

INTEGER_TEXT = r"^[+-]?[0-9]+\z"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
TIMESTAMP_TEXT = r"^([0-9]{4}-[0-9]{2}-[0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})\z"
# A doubled quote inside a cell reads as the end of one section and the start of the next.
QUOTED_SECTION = r'"[^"]*"'
SPLIT_OPTIONS = {"quote": '"', "escape": '"', "mode": "PERMISSIVE"}


def landed_source(file_path: Column) -> Column:
    """The source named by the folder after ``landing/``."""
    return F.regexp_extract(file_path, r"(?:^|/)landing/([^/]+)/", 1)


def line_body(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, "\r\\z", "")


def is_data_line(line_no: Column, line: Column) -> Column:
    """After the header and not blank."""
    return (line_no > 1) & (line_body(line) != "")


def cell_count(body: Column) -> Column:
    """Number of comma-separated cells, quoted commas not counted."""
    unquoted = F.regexp_replace(body, QUOTED_SECTION, "")
    return F.length(unquoted) - F.length(F.regexp_replace(unquoted, ",", "")) + 1


def split_cells(body: Column, width: int) -> Column:
    """The first ``width`` cells as text; missing and empty cells are null."""
    schema = ", ".join(f"c{i} string" for i in range(width))
    return F.from_csv(body, schema, SPLIT_OPTIONS)


def parse_cell(cell: Column, data_type: DataType) -> Column:
    """A cell typed as its column: null when empty or not parseable.

    Integers and decimals in plain decimal notation; dates as a real
    ``yyyy-MM-dd`` day; timestamps as ``yyyy-MM-dd HH:mm:ss`` in UTC with
    hour 0-23 and minute and second 0-59.
    """
    if isinstance(data_type, StringType):
        return cell
    if isinstance(data_type, IntegerType):
        return F.when(cell.rlike(INTEGER_TEXT), cell.try_cast("int"))
    if isinstance(data_type, DoubleType):
        return F.when(cell.rlike(DECIMAL_TEXT), cell.try_cast("double"))
    if isinstance(data_type, DateType):
        return business_day(cell)
    if isinstance(data_type, TimestampType):
        parts = [F.regexp_extract(cell, TIMESTAMP_TEXT, i).try_cast("int") for i in (2, 3, 4)]
        valid_clock = (parts[0] <= 23) & (parts[1] <= 59) & (parts[2] <= 59)
        day = business_day(F.regexp_extract(cell, TIMESTAMP_TEXT, 1))
        return F.when(
            cell.rlike(TIMESTAMP_TEXT) & valid_clock,
            day_at_seconds(day, parts[0] * 3600 + parts[1] * 60 + parts[2]),
        )
    raise TypeError(f"no cell parser for {data_type}")


def _typed_lines(lines: DataFrame, layout: StructType, keys: list[str]) -> DataFrame:
    width = len(layout.fields)
    names = layout_columns(layout)
    body = line_body(F.col("line"))
    # Parse each line once. The one-element explode is a Generate node, which
    # the optimizer does not look through: without it, filters on the outcome
    # would be rewritten to re-run the parser for every column that uses it.
    split = lines.select(
        "file_path",
        "line_no",
        "line",
        cell_count(body).alias("_cells"),
        F.explode(F.array(split_cells(body, width))).alias("_text"),
    )
    text = [F.col("_text").getField(f"c{i}") for i in range(width)]
    typed = [parse_cell(text[i], f.dataType).alias(f.name) for i, f in enumerate(layout.fields)]
    bad = [text[i].isNotNull() & parse_cell(text[i], f.dataType).isNull() for i, f in enumerate(layout.fields)]
    key_empty = F.greatest(*[text[names.index(k)].isNull().cast("int") for k in keys])
    return split.select(
        "file_path",
        "line_no",
        "line",
        "_cells",
        *typed,
        F.greatest(*[b.cast("int") for b in bad]).alias("_bad"),
        key_empty.alias("_key_empty"),
    )


def transaction_line_reason(cells: Column, key_empty: Column, bad: Column) -> Column:
    """First applicable quarantine reason, or null for a loadable line."""
    return (
        F.when(cells != len(TRANSACTIONS_LAYOUT.fields), "cell_count")
        .when(key_empty == 1, "null_key")
        .when(bad == 1, "bad_value")
    )


TYPED_EXTRA = ["repaired", "transaction_ts"]


def tag_landed_transactions(lines: DataFrame) -> DataFrame:
    """Every data line of the landed transactions files, typed and tagged.

    Columns: ``file_path``, ``line_no``, ``line``, the 17 typed source
    columns, the repaired clock and derived timestamp, and ``reason``: null
    for a loadable line, else the first applicable quarantine reason.
    """
    data = lines.where(
        (landed_source(F.col("file_path")) == "transactions") & is_data_line(F.col("line_no"), F.col("line"))
    )
    # A key cell that is present but not parseable is a bad value, not a missing key.
    typed = _typed_lines(data, TRANSACTIONS_LAYOUT, ["column_a", "trans_id", "account_id"])
    return typed.select(
        "file_path",
        "line_no",
        "line",
        *layout_columns(TRANSACTIONS_LAYOUT),
        repair_clock("fulltime").alias("repaired"),
        transaction_timestamp("date", "fulltime").alias("transaction_ts"),
        transaction_line_reason(F.col("_cells"), F.col("_key_empty"), F.col("_bad")).alias("reason"),
    )


def loaded_rows(tagged: DataFrame) -> DataFrame:
    """Typed rows of the loadable lines."""
    return tagged.where(F.col("reason").isNull()).select(
        "file_path", "line_no", *layout_columns(TRANSACTIONS_LAYOUT), *TYPED_EXTRA
    )


def quarantined_lines(tagged: DataFrame) -> DataFrame:
    """Lines set aside, as stored, with their reason."""
    return tagged.where(F.col("reason").isNotNull()).select("file_path", "line_no", "line", "reason")


def split_landed_transactions(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(typed, quarantined)`` views of the landed transactions lines.

    Every data line lands in exactly one of them; repeated lines are kept.
    Each view re-reads the lines; :func:`land_transactions` writes both in
    one pass.
    """
    tagged = tag_landed_transactions(lines)
    return loaded_rows(tagged), quarantined_lines(tagged)


def land_transactions(spark, lines: DataFrame, typed_folder: str, quarantine_folder: str) -> tuple[DataFrame, DataFrame]:
    """Append loadable lines to the typed table and the rest to the quarantine.

    The lines are parsed once and materialised in the checkpoint folder, and
    both tables are appended from that. Returns both tables as read back.
    """
    from ledgerline.workspace import cut_lineage

    tagged = cut_lineage(tag_landed_transactions(lines))
    typed = loaded_rows(tagged)
    quarantined = quarantined_lines(tagged)
    typed.write.mode("append").parquet(typed_folder)
    quarantined.write.mode("append").parquet(quarantine_folder)
    return (
        spark.read.schema(typed.schema).parquet(typed_folder),
        spark.read.schema(quarantined.schema).parquet(quarantine_folder),
    )


def file_validation_report(lines: DataFrame) -> DataFrame:
    """Per landed file: header match, data and blank lines, bad cell counts, repeats.

    Lines are first counted per distinct text within a file, so a repeated
    line costs one row per task before the shuffle.
    """
    source = landed_source(F.col("file_path"))
    width = F.lit(None).cast("int")
    header = F.lit(None).cast("string")
    for name, layout in LAYOUTS.items():
        width = F.when(source == name, F.lit(len(layout.fields))).otherwise(width)
        header = F.when(source == name, F.lit(",".join(layout_columns(layout)))).otherwise(header)
    body = line_body(F.col("line"))
    data = is_data_line(F.col("line_no"), F.col("line"))
    per_text = lines.groupBy("file_path", "line").agg(
        F.count(F.when(data, True)).alias("data_n"),
        F.count(F.when((F.col("line_no") > 1) & ~data, True)).alias("blank_n"),
        F.count(F.when(data & (cell_count(body) != width), True)).alias("bad_n"),
        F.max(F.when(F.col("line_no") == 1, F.regexp_replace("line", "^\ufeff", ""))).alias("first_line"),
    )
    per_file = per_text.groupBy("file_path").agg(
        F.max("first_line").alias("first_line"),
        F.sum("data_n").alias("data_lines"),
        F.sum("blank_n").alias("blank_lines"),
        F.sum("bad_n").alias("bad_cell_count"),
        F.sum(F.greatest(F.col("data_n") - 1, F.lit(0))).alias("repeated_lines"),
    )
    return per_file.select(
        "file_path",
        source.alias("source"),
        F.coalesce(F.col("first_line") == header, F.lit(False)).alias("header_matches"),
        F.col("data_lines").cast("long"),
        F.col("blank_lines").cast("long"),
        F.col("bad_cell_count").cast("long"),
        F.col("repeated_lines").cast("long"),
    )
