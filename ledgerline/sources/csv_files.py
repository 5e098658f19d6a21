"""Header-led CSV files read with the fixed positional layouts.

Cells bind by position whatever the header says; the first line of each file
is skipped. Fields may be double-quoted with doubled quotes inside. Empty
cells and cells that do not parse as their column's type are null, short
lines get trailing nulls, extra cells are dropped, blank lines give no row,
and declared NOT NULL keys are not enforced. Dates must be ``yyyy-MM-dd`` and
timestamps ``yyyy-MM-dd HH:mm:ss`` in UTC with a valid clock: explicit
formats keep Spark from falling back to lenient parsing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from ledgerline.schemas import ACCOUNTS_LAYOUT, CLIENTS_LAYOUT, TRANSACTIONS_LAYOUT, nullable
from ledgerline.sources.landing import parse_cell

CSV_OPTIONS = {
    "header": "true",
    "enforceSchema": "true",
    "mode": "PERMISSIVE",
    "quote": '"',
    "escape": '"',
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "timeZone": "UTC",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_layout_csv(
    spark: SparkSession, paths: str | list[str], layout: StructType, options: dict[str, str] | None = None
) -> DataFrame:
    """Read a folder, glob or list of CSV files with a fixed layout.

    ``options`` override the defaults above (for example another
    ``mode``). Folder partition columns, if any, are not part of the result.
    """
    # Spark also reads "12f", "0x1p3" and "NaN" as doubles, so these columns come as text and are typed here.
    as_text = StructType([StructField(f.name, StringType()) if f.dataType == DoubleType() else f for f in nullable(layout)])
    reader = spark.read.schema(as_text).options(**{**CSV_OPTIONS, **(options or {})})
    df = reader.csv(paths if isinstance(paths, list) else [paths])
    return df.select(
        *[parse_cell(F.col(f.name), f.dataType).alias(f.name) if f.dataType == DoubleType() else f.name for f in layout]
    )


def read_accounts_csv(spark: SparkSession, paths: str | list[str], options: dict[str, str] | None = None) -> DataFrame:
    """Accounts files, 8 columns."""
    return read_layout_csv(spark, paths, ACCOUNTS_LAYOUT, options)


def read_clients_csv(spark: SparkSession, paths: str | list[str], options: dict[str, str] | None = None) -> DataFrame:
    """Clients files, 21 columns."""
    return read_layout_csv(spark, paths, CLIENTS_LAYOUT, options)


def read_transactions_csv(
    spark: SparkSession, paths: str | list[str], options: dict[str, str] | None = None
) -> DataFrame:
    """Transactions files, 17 columns."""
    return read_layout_csv(spark, paths, TRANSACTIONS_LAYOUT, options)
