"""Account ledgers: whether each balance follows from the one before it, and account statements.

An account can hold a large share of all postings, so an account's history is
not put into one task. It is cut into months: within a month the previous
balance is the row before, and the first row of a month takes the last balance
of the nearest earlier month, from a table with one row per account and month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.clock import transaction_timestamp
from ledgerline.operators.components import join_apart
from ledgerline.operators.quality import utc_date

ADDING = ["CASH CREDIT", "COLLECTION FROM OTHER BANK"]
SUBTRACTING = ["CARD WITHDRAWAL", "CASH WITHDRAWAL", "REMITTANCE TO OTHER BANK"]
TOLERANCE = 0.005

MONTHLY, WEEKLY, EACH_POSTING = "MONTHLY ISSUANCE", "WEEKLY ISSUANCE", "ISSUANCE AFTER TRANSACTION"


def amount_sign(kind: Column, operation: Column) -> Column:
    """1 if the posting adds to the balance, -1 if it takes from it, null if neither can be told.

    The type decides; the operation only where the type is null or another one.
    """
    kind, operation = F.upper(F.trim(kind)), F.upper(F.trim(operation))
    return (
        F.when(kind == "CREDIT", 1)
        .when(kind.isin("DEBIT", "CASH DEBIT"), -1)
        .when(operation.isin(ADDING), 1)
        .when(operation.isin(SUBTRACTING), -1)
    )


def _postings(ledger: DataFrame) -> DataFrame:
    """Postings of known accounts with their time and month; exact copies count once."""
    sign = amount_sign(F.col("type"), F.col("operation"))
    amount_if = lambda wanted: F.coalesce(F.when(sign == wanted, F.col("amount")), F.lit(0.0))
    return (
        ledger.where(F.col("account_id").isNotNull())
        .distinct()
        .select(
            "trans_id",
            "account_id",
            transaction_timestamp("date", "fulltime", roll=True).alias("transaction_ts"),
            (F.col("amount") * sign).alias("signed_amount"),
            amount_if(1).alias("credit"),
            amount_if(-1).alias("debit"),
            "balance",
        )
        .withColumn("month", F.trunc("transaction_ts", "month"))
    )


def _in_order(postings: DataFrame) -> DataFrame:
    """Add each posting's ``place`` in its account's history, from 1, and the balance before it.

    Postings without a readable time have no place in the order: no balance
    comes before them, and they come before none.
    """
    in_month = Window.partitionBy("account_id", "month").orderBy("transaction_ts", "trans_id")
    placed = postings.withColumn("nth", F.row_number().over(in_month)).withColumn("before", F.lag("balance").over(in_month))
    months = (
        postings.where(F.col("month").isNotNull())
        .groupBy("account_id", "month")
        .agg(F.count(F.lit(1)).alias("n"), F.max_by(F.struct("balance"), F.struct("transaction_ts", "trans_id")).alias("last"))
    )
    by_month = Window.partitionBy("account_id").orderBy("month")
    carried = months.select(
        "account_id",
        "month",
        F.lag("last.balance").over(by_month).alias("carried"),
        (F.sum("n").over(by_month) - F.col("n")).alias("earlier"),
    )
    previous = F.when(F.col("month").isNotNull(), F.when(F.col("nth") == 1, F.col("carried")).otherwise(F.col("before")))
    return (
        placed.join(carried, ["account_id", "month"], "left")
        .withColumn("place", F.col("earlier") + F.col("nth"))
        .withColumn("previous_balance", previous)
    )


def balance_continuity(ledger: DataFrame) -> DataFrame:
    """Each posting of a known account with the balance before it, and whether its own balance follows."""
    gap = F.abs(F.col("balance") - (F.col("previous_balance") + F.col("signed_amount")))
    return _in_order(_postings(ledger)).select(
        "trans_id", "account_id", "transaction_ts", "signed_amount", "balance", "previous_balance",
        (F.round(gap, 6) <= TOLERANCE).alias("follows"),
    )


def account_statements(ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    """Each account's statements: one row per period with postings, at the account's statement frequency.

    Periods are calendar months, weeks from Monday, or single postings.
    Accounts with another frequency, or none, get no statement; an account
    with several gets each once. A statement opens with the balance that the
    one before it closed with. Postings without a readable time are in none.

    Postings are summed up per account and day before they meet the
    frequencies, so an account with many postings stays small from there on.
    """
    postings = _postings(ledger).where(F.col("transaction_ts").isNotNull()).withColumn("day", utc_date(F.col("transaction_ts")))
    schedule = F.upper(F.trim(F.regexp_replace("frequency", r"\s+", " ")))
    schedules = accounts.select("account_id", schedule.alias("schedule")).distinct()
    days = postings.groupBy("account_id", "day").agg(
        F.count(F.lit(1)).alias("postings"),
        F.sum("credit").alias("credits"),
        F.sum("debit").alias("debits"),
        F.max_by(F.struct("balance"), F.struct("transaction_ts", "trans_id")).alias("last"),
    )
    monthly = F.col("schedule") == MONTHLY
    periods = (
        days.join(schedules.where(F.col("schedule").isin(MONTHLY, WEEKLY)), "account_id")
        .withColumn("first_day", F.when(monthly, F.trunc("day", "month")).otherwise(F.trunc("day", "week")))
        .groupBy("account_id", "schedule", "first_day")
        .agg(*[F.sum(c).alias(c) for c in ("postings", "credits", "debits")], F.max_by("last", "day").alias("last"))
    )
    in_time = Window.partitionBy("account_id", "schedule").orderBy("first_day")
    by_period = periods.select(
        "account_id",
        "schedule",
        F.row_number().over(in_time).alias("statement_no"),
        "first_day",
        F.when(monthly, F.last_day("first_day")).otherwise(F.date_add("first_day", 6)).alias("last_day"),
        "postings",
        "credits",
        "debits",
        F.lag("last.balance").over(in_time).alias("opening_balance"),
        F.col("last.balance").alias("closing_balance"),
    )
    alone = join_apart(_in_order(postings), schedules.where(F.col("schedule") == EACH_POSTING), "account_id").select(
        "account_id",
        "schedule",
        F.col("place").cast("int").alias("statement_no"),
        F.col("day").alias("first_day"),
        F.col("day").alias("last_day"),
        F.lit(1).cast("long").alias("postings"),
        F.col("credit").alias("credits"),
        F.col("debit").alias("debits"),
        F.col("previous_balance").alias("opening_balance"),
        F.col("balance").alias("closing_balance"),
    )
    return by_period.unionByName(alone)
