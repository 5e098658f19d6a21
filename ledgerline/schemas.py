"""Fixed positional layouts of the bank's source files.

The source systems deliver CSV files whose columns bind by position, so the
order below is part of the agreement with the source systems. Keys are declared
non-nullable, as the sources declare them, but nothing enforces that: readers
keep rows with missing keys and the jobs treat null keys as non-matching.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ACCOUNTS_LAYOUT = StructType(
    [
        StructField("account_id", StringType(), False),
        StructField("district_id", StringType()),
        StructField("frequency", StringType()),
        StructField("parseddate", DateType()),
        StructField("year", IntegerType()),
        StructField("month", IntegerType()),
        StructField("day", IntegerType()),
        StructField("date", DateType()),
    ]
)

CLIENTS_LAYOUT = StructType(
    [
        StructField("client_id", StringType(), False),
        StructField("acc_id", StringType(), False),
        StructField("sex", StringType()),
        StructField("fulldate", DateType()),
        StructField("day", IntegerType()),
        StructField("month", IntegerType()),
        StructField("year", IntegerType()),
        StructField("age", IntegerType()),
        StructField("social", StringType()),
        StructField("first", StringType()),
        StructField("middle", StringType()),
        StructField("last", StringType()),
        StructField("phone", StringType()),
        StructField("email", StringType()),
        StructField("address_1", StringType()),
        StructField("address_2", StringType()),
        StructField("city", StringType()),
        StructField("state", StringType()),
        StructField("zipcode", StringType()),
        StructField("district_id", StringType()),
        StructField("date", DateType()),
    ]
)

TRANSACTIONS_LAYOUT = StructType(
    [
        StructField("column_a", IntegerType(), False),
        StructField("trans_id", StringType(), False),
        StructField("account_id", StringType(), False),
        StructField("type", StringType()),
        StructField("operation", StringType()),
        StructField("amount", DoubleType()),
        StructField("balance", DoubleType()),
        StructField("k_symbol", StringType()),
        StructField("bank", StringType()),
        StructField("account", StringType()),
        StructField("year", IntegerType()),
        StructField("month", IntegerType()),
        StructField("day", IntegerType()),
        StructField("fulldate", DateType()),
        StructField("fulltime", StringType()),
        StructField("fulldatewithtime", TimestampType()),
        StructField("date", StringType()),
    ]
)

# Columns the loader adds to landed transactions: the file a row came from and
# when it was loaded.
LOAD_COLUMNS = StructType(
    [
        StructField("source_file", StringType()),
        StructField("loaded_at", TimestampType()),
    ]
)

LAYOUTS = {
    "accounts": ACCOUNTS_LAYOUT,
    "clients": CLIENTS_LAYOUT,
    "transactions": TRANSACTIONS_LAYOUT,
}


def layout_columns(layout: StructType) -> list[str]:
    """Column names of a layout in file order."""
    return [f.name for f in layout.fields]


def nullable(layout: StructType) -> StructType:
    """The layout with every column nullable, as files actually deliver it."""
    return StructType([StructField(f.name, f.dataType, True) for f in layout.fields])
