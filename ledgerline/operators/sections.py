"""Pack flat source rows into change-record sections.

Each source table becomes one row per input row with its columns grouped into
named sections, each wrapped in an ``INSERT`` change record. All of it is a
single projection, so Catalyst prunes the unused source columns at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.clock import business_day, clock_seconds, format_clock, timestamp_at
from ledgerline.functions.records import change_record, nest, section_records

# Client sections: output field names mapped to source columns. The birth
# date comes from ``fulldate`` (not ``date``, which is the client-since day).
CLIENT_PERSONAL = {
    "sex": "sex",
    "birthdate": "fulldate",
    "age": "age",
    "social": "social",
    "name": {"firstName": "first", "middleName": "middle", "lastName": "last"},
}
CLIENT_CONTACT = {"phone": "phone", "email": "email"}
CLIENT_ADDRESS = {
    "address_1": "address_1",
    "address_2": "address_2",
    "city": "city",
    "state": "state",
    "zipcode": "zipcode",
    "district_id": "district_id",
}
CLIENT_SECTIONS = {
    "accountIdentifier": "acc_id",
    "personalDetails": CLIENT_PERSONAL,
    "contactDetails": CLIENT_CONTACT,
    "addressDetails": CLIENT_ADDRESS,
}

# Account sections: the opening day comes from ``date``, not ``parseddate``.
ACCOUNT_SECTIONS = {
    "districtID": "district_id",
    "frequency": "frequency",
    "parsedDate": "date",
}

TRANSACTION_ACCOUNT = {"account_id": "account_id", "accountBalance": "balance", "bank": "bank"}
TRANSACTION_DETAILS = {
    "trans_id": "trans_id",
    "transactionType": "type",
    "transactionOperation": "operation",
    "transactionAmount": "amount",
    "transactionPurpose": "k_symbol",
}


def nest_columns(clients: DataFrame) -> DataFrame:
    """Group client columns into named, renamed structs without change records."""
    return clients.select(
        "client_id",
        nest(CLIENT_PERSONAL).alias("personal"),
        nest(CLIENT_CONTACT).alias("contact"),
        nest(CLIENT_ADDRESS).alias("address"),
    )


def wrap_change_records(df: DataFrame, key: str) -> DataFrame:
    """Keep ``key`` and wrap every other column, in order, in an insert record."""
    return df.select(
        F.col(key),
        *[change_record(F.col(c)).alias(c) for c in df.columns if c != key],
    )


def client_sections(clients: DataFrame) -> DataFrame:
    """``client_id`` and the four client sections, one row per client row."""
    return clients.select("client_id", *section_records(CLIENT_SECTIONS))


def account_sections(accounts: DataFrame) -> DataFrame:
    """``account_id`` and the account's district, frequency and opening-day records."""
    return accounts.select("account_id", *section_records(ACCOUNT_SECTIONS))


def transaction_sections(
    transactions: DataFrame, roll_past_midnight: bool = False, strict_clock: bool = False
) -> DataFrame:
    """``trans_id`` and the account, details and time sections of each transaction.

    The time section carries the repaired clock text, the date text as stored
    and the timestamp derived from both. The account key survives only inside
    ``accountInformation``. Clock seconds and the business day are computed
    once per row in a projection of their own, which the optimizer keeps
    because they are referenced several times.
    """
    used = ["trans_id", "account_id", "balance", "bank", "type", "operation", "amount", "k_symbol", "date"]
    prepared = transactions.select(
        *used,
        "fulltime",
        clock_seconds("fulltime").alias("_seconds"),
        business_day("date").alias("_day"),
    )
    repaired = format_clock(F.col("_seconds"))
    if strict_clock:
        repaired = F.when(
            F.col("fulltime").isNotNull() & F.col("_seconds").isNull(),
            F.raise_error(F.concat(F.lit("malformed clock text: "), F.col("fulltime"))),
        ).otherwise(repaired)
    time_section = {
        "transactionTime": repaired,
        "transactionDate": "date",
        "transactionDatetime": timestamp_at(F.col("_day"), F.col("_seconds"), roll=roll_past_midnight),
    }
    return prepared.select(
        "trans_id",
        *section_records(
            {
                "accountInformation": TRANSACTION_ACCOUNT,
                "transactionDetails": TRANSACTION_DETAILS,
                "transactionTime": time_section,
            }
        ),
    )


def show_records(df: DataFrame, records: list[str]) -> DataFrame:
    """Replace each named record column by its new value, keeping column order."""
    return df.select(*[F.col(c).getField("newValue").alias(c) if c in records else F.col(c) for c in df.columns])
