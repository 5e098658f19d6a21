"""Data-quality reports over the source tables and the event job's joins.

Every report is an aggregation or a join against a distinct key set; key
matching is exact text equality and nulls never match. Aggregations run
partially on the map side, so a key that holds a large share of the rows (a
clearing account, or a file delivered many times) shrinks to one row per task
before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.clock import business_day, clock_part, repair_clock


def distinct_keys(df: DataFrame, key: str, alias: str | None = None) -> DataFrame:
    """The distinct non-null values of ``key``, as one column."""
    name = alias or key
    return df.select(F.col(key).alias(name)).where(F.col(name).isNotNull()).distinct()


def key_integrity(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """Nulls, repeats and exact duplicate rows of one table's key, as one row.

    Whole rows are first counted per distinct row (nulls equal to nulls), then
    per key, so the second shuffle carries only distinct rows.
    """
    per_row = df.groupBy(*df.columns).count()
    per_key = per_row.groupBy(key).agg(F.sum("count").alias("rows"), F.count(F.lit(1)).alias("versions"))
    is_null = F.col(key).isNull()
    return per_key.agg(
        F.sum("rows").alias("rows"),
        F.coalesce(F.sum(F.when(is_null, F.col("rows"))), F.lit(0)).alias("null_keys"),
        F.count(F.when(~is_null, True)).alias("distinct_keys"),
        F.count(F.when(~is_null & (F.col("rows") > 1), True)).alias("repeated_keys"),
        (F.sum("rows") - F.sum("versions")).alias("duplicate_rows"),
    ).select(
        F.lit(table_name).alias("table_name"),
        F.lit(key).alias("key_column"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
        F.col("null_keys").cast("long").alias("null_keys"),
        F.col("distinct_keys").cast("long").alias("distinct_keys"),
        F.col("repeated_keys").cast("long").alias("repeated_keys"),
        F.coalesce(F.col("duplicate_rows"), F.lit(0)).cast("long").alias("duplicate_rows"),
    )


def key_integrity_report(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """One :func:`key_integrity` row per ``table_name -> (table, key column)``."""
    return reduce(DataFrame.unionByName, [key_integrity(df, name, key) for name, (df, key) in tables.items()])


def source_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each named source, repeats and malformed rows included."""
    counts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()]
    return reduce(DataFrame.unionByName, counts)


def clients_without_account(clients: DataFrame, accounts: DataFrame) -> DataFrame:
    """Client rows whose account is null or absent from the account table."""
    keys = distinct_keys(accounts, "account_id", "_account")
    missing = clients.join(keys, F.col("acc_id") == F.col("_account"), "left_anti")
    return missing.select(
        "client_id",
        "acc_id",
        F.when(F.col("acc_id").isNull(), "null_account").otherwise("unknown_account").alias("reason"),
    )


def accounts_without_transactions(accounts: DataFrame, transactions: DataFrame, clients: DataFrame) -> DataFrame:
    """Accounts with no transaction row, with their row count and holders."""
    rows = accounts.where(F.col("account_id").isNotNull()).groupBy("account_id").agg(F.count(F.lit(1)).alias("account_rows"))
    idle = rows.join(distinct_keys(transactions, "account_id", "_tx"), F.col("account_id") == F.col("_tx"), "left_anti")
    holders = (
        clients.where(F.col("client_id").isNotNull() & F.col("acc_id").isNotNull())
        .groupBy(F.col("acc_id").alias("_held"))
        .agg(F.countDistinct("client_id").alias("holders"))
    )
    return idle.join(holders, F.col("account_id") == F.col("_held"), "left").select(
        "account_id", "account_rows", F.coalesce("holders", F.lit(0)).cast("long").alias("holders")
    )


def orphan_transactions(transactions: DataFrame, accounts: DataFrame, clients: DataFrame) -> DataFrame:
    """Transaction rows that reach no event, with the reason.

    A transaction reaches an event only through an account row that some
    client row names. The two key sets are first combined into one small
    table of flags per key, so the transactions take part in a single join,
    on the preserved side, where AQE can split a skewed key's partition.
    """
    known = distinct_keys(accounts, "account_id", "_known")
    held = distinct_keys(clients, "acc_id", "_held")
    flags = known.join(held, F.col("_known") == F.col("_held"), "full").select(
        F.coalesce("_known", "_held").alias("_key"),
        F.col("_known").isNotNull().alias("_is_known"),
        F.col("_held").isNotNull().alias("_is_held"),
    )
    tagged = transactions.select("trans_id", "account_id").join(flags, F.col("account_id") == F.col("_key"), "left")
    reason = (
        F.when(F.col("account_id").isNull(), "null_account")
        .when(~F.coalesce(F.col("_is_known"), F.lit(False)), "unknown_account")
        .when(~F.coalesce(F.col("_is_held"), F.lit(False)), "unheld_account")
    )
    return tagged.select("trans_id", "account_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def unreferenced_accounts(accounts: DataFrame, clients: DataFrame, transactions: DataFrame) -> DataFrame:
    """Accounts no client holds, with how many transaction rows they carry."""
    unheld = distinct_keys(accounts, "account_id").join(
        distinct_keys(clients, "acc_id", "_held"), F.col("account_id") == F.col("_held"), "left_anti"
    )
    counts = (
        transactions.where(F.col("account_id").isNotNull())
        .groupBy(F.col("account_id").alias("_tx"))
        .agg(F.count(F.lit(1)).alias("transaction_rows"))
    )
    return unheld.join(counts, F.col("account_id") == F.col("_tx"), "left").select(
        "account_id", F.coalesce("transaction_rows", F.lit(0)).cast("long").alias("transaction_rows")
    )


def shared_accounts(clients: DataFrame) -> DataFrame:
    """Accounts with two or more distinct holders, and the holders' ids."""
    pairs = clients.where(F.col("acc_id").isNotNull() & F.col("client_id").isNotNull()).select("acc_id", "client_id").distinct()
    return (
        pairs.groupBy(F.col("acc_id").alias("account_id"))
        .agg(F.count(F.lit(1)).alias("holders"), F.sort_array(F.collect_list("client_id")).alias("client_ids"))
        .where(F.col("holders") >= 2)
    )


def duplicate_account_keys(accounts: DataFrame) -> DataFrame:
    """Account ids on more than one row, how many versions, and whether they conflict."""
    per_row = accounts.where(F.col("account_id").isNotNull()).groupBy(*accounts.columns).count()
    return (
        per_row.groupBy("account_id")
        .agg(F.sum("count").cast("long").alias("rows"), F.count(F.lit(1)).cast("long").alias("versions"))
        .where(F.col("rows") > 1)
        .select("account_id", "rows", "versions", (F.col("versions") > 1).alias("conflicting"))
    )


def dedupe_transactions(transactions: DataFrame) -> DataFrame:
    """One current row per ``trans_id``: latest ``loaded_at``, then greatest
    ``(source_file, column_a)``.

    Written as a ``max`` over a struct led by the ordering columns rather than
    a window: the aggregate combines map-side, so a transaction delivered many
    times is reduced before the shuffle instead of sorted in one task.
    """
    order = ["loaded_at", "source_file", "column_a"]
    rest = [c for c in transactions.columns if c not in order and c != "trans_id"]
    latest = transactions.groupBy("trans_id").agg(F.max(F.struct(*order, *rest)).alias("_latest"))
    return latest.select(
        *[F.col("trans_id") if c == "trans_id" else F.col("_latest").getField(c).alias(c) for c in transactions.columns]
    )


def clock_category(fulltime: Column) -> Column:
    """How clock repair treats a clock text."""
    hours = F.floor(
        (clock_part(fulltime, 1) * 3600 + clock_part(fulltime, 2) * 60 + clock_part(fulltime, 3)) / 3600
    )
    overflow = (clock_part(fulltime, 2) >= 60) | (clock_part(fulltime, 3) >= 60)
    return (
        F.when(fulltime.isNull(), "null")
        .when(repair_clock(fulltime).isNull(), "invalid")
        .when(hours >= 24, "beyond_day")
        .when(overflow, "carried")
        .otherwise("in_range")
    )


def clock_repair_audit(transactions: DataFrame) -> DataFrame:
    """Row counts per clock category; categories with no rows are absent."""
    return transactions.groupBy(clock_category(F.col("fulltime")).alias("category")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def invalid_clock_rows(transactions: DataFrame) -> DataFrame:
    """Rows whose clock text is present but cannot be repaired, with their origin."""
    return transactions.where(F.col("fulltime").isNotNull() & repair_clock("fulltime").isNull()).select(
        "trans_id", "fulltime", "source_file", "column_a"
    )


def date_text_category(date_text: Column) -> Column:
    """Whether a date text names a calendar day."""
    return (
        F.when(date_text.isNull(), "null")
        .when(~date_text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), "wrong_pattern")
        .when(business_day(date_text).isNull(), "impossible_day")
        .otherwise("valid")
    )


def date_text_audit(transactions: DataFrame) -> DataFrame:
    """Row counts per date-text category; categories with no rows are absent."""
    return transactions.groupBy(date_text_category(F.col("date")).alias("category")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def utc_date(ts: Column) -> Column:
    """The UTC calendar day of an instant, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def late_transactions(transactions: DataFrame, max_lag_days: int = 3) -> DataFrame:
    """Rows loaded more than ``max_lag_days`` after their business day."""
    day = business_day(F.col("date"))
    lagged = transactions.select(
        "trans_id",
        "account_id",
        day.alias("business_day"),
        "loaded_at",
        F.datediff(utc_date(F.col("loaded_at")), day).alias("lag_days"),
    )
    return lagged.where(F.col("lag_days") > max_lag_days)
