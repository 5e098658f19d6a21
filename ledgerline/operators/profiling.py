"""Size and skew profiles: document sizes, busiest accounts, distinct keys.

Document sizes decide whether an event fits the message limit and executor
memory; account skew decides join and document sizes. The approximate
profiles are one pass over the data with bounded state per task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MESSAGE_LIMIT_BYTES = 1_000_000


def message_bytes(events: DataFrame) -> Column:
    """UTF-8 length of each event's keyed message value, without building it.

    The value is the event's fields in order with ``clientData`` as a JSON
    array, so its length is that of the event with an empty array plus the
    encoded length of every element plus the commas between them. A document
    too large to hold as one string (Java strings stop at 2 GB) can still be
    measured and reported.
    """
    from ledgerline.operators.messages import JSON_OPTIONS

    data = F.col("clientData")
    shell = F.struct(*[F.slice(data, 1, 0).alias(c) if c == "clientData" else F.col(c) for c in events.columns])
    elements = F.aggregate(
        F.transform(data, lambda e: F.octet_length(F.to_json(e, JSON_OPTIONS)).cast("long")),
        F.lit(0).cast("long"),
        lambda total, n: total + n,
    )
    commas = F.greatest(F.size(data) - 1, F.lit(0)).cast("long")
    return F.octet_length(F.to_json(shell, JSON_OPTIONS)).cast("long") + elements + commas


def event_size_profile(events: DataFrame) -> DataFrame:
    """Per event: elements, transactions, distinct accounts and message bytes.

    ``message_bytes`` is the UTF-8 length of the keyed message value exactly
    as it is encoded for publishing (see :func:`message_bytes`).
    """
    data = F.col("clientData")
    return events.select(
        "client_id",
        F.size(data).alias("elements"),
        F.size(F.filter(data, lambda e: e.getField("transactionDetails").isNotNull())).cast("long").alias("transactions"),
        F.size(
            F.array_distinct(
                F.filter(
                    F.transform(data, lambda e: e.getField("accountIdentifier").getField("newValue")),
                    lambda a: a.isNotNull(),
                )
            )
        )
        .cast("long")
        .alias("accounts"),
        message_bytes(events).alias("message_bytes"),
    )


def oversized_events(events: DataFrame, limit_bytes: int = MESSAGE_LIMIT_BYTES) -> DataFrame:
    """Events whose keyed message value exceeds ``limit_bytes``."""
    return (
        event_size_profile(events)
        .where(F.col("message_bytes") > limit_bytes)
        .select("client_id", "elements", "message_bytes")
    )


def document_size_quantiles(
    documents: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles of elements per document, plus the exact maximum.

    ``documents`` holds either ``clientData`` arrays or ready element counts
    in ``n``. ``percentile_approx`` keeps a bounded sketch per task (rank
    error about 1/accuracy); the maximum is exact and reported as quantile 1.0.
    """
    size = F.col("n") if "n" in documents.columns else F.size("clientData")
    summary = documents.agg(
        F.percentile_approx(size, list(quantiles), accuracy).alias("_q"),
        F.max(size).alias("_max"),
    )
    rows = [F.struct(F.lit(float(q)).alias("quantile"), F.col("_q")[i].alias("elements")) for i, q in enumerate(quantiles)]
    rows.append(F.struct(F.lit(1.0).alias("quantile"), F.col("_max").alias("elements")))
    return summary.select(F.explode(F.array(*rows)).alias("r")).select(
        F.col("r.quantile").alias("quantile"), F.col("r.elements").cast("int").alias("elements")
    )


def busiest_accounts(transactions: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` accounts by transaction rows, ties by account id.

    Counts combine map-side; ``orderBy(...).limit`` plans as a per-partition
    top-k followed by one small merge, so only ``top`` rows per task move.
    """
    counts = (
        transactions.where(F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(F.count(F.lit(1)).alias("transaction_rows"))
    )
    leaders = counts.orderBy(F.desc("transaction_rows"), F.asc("account_id")).limit(top)
    rank = F.row_number().over(Window.orderBy(F.desc("transaction_rows"), F.asc("account_id")))
    return leaders.select(rank.alias("rank"), "account_id", "transaction_rows")


def heavy_hitters(df: DataFrame, column: str, support: float = 0.01) -> DataFrame:
    """Values of ``column`` holding at least ``support`` of all rows, in one pass.

    One frequent-items sketch with room for far more values than can reach
    the support; it combines map-side. Values are reported when their
    estimate reaches 3/4 of the support, so an estimate that is a little low
    loses none.
    """
    most = int(2 / support)
    sketch = df.agg(F.call_function("approx_top_k", F.col(column), F.lit(most), F.lit(50 * most)).alias("top"), F.count(F.lit(1)).alias("n"))
    found = sketch.select("n", F.explode("top").alias("found")).select("n", "found.*")
    return found.where(F.col("item").isNotNull() & (F.col("count") >= F.col("n") * (0.75 * support))).select(
        F.col("item").alias(column), F.col("count").alias("est")
    )


def busiest_accounts_approx(transactions: DataFrame, support: float = 0.01) -> DataFrame:
    """Accounts holding at least ``support`` of the transaction rows, estimated."""
    return heavy_hitters(transactions, "account_id", support).select(
        "account_id", F.col("est").cast("long").alias("est_rows")
    )


def distinct_keys_approx(columns: dict[tuple[str, str], DataFrame], relative_error: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null values per (table, column)."""
    rows = [
        df.agg(F.approx_count_distinct(key, relative_error).alias("est_distinct")).select(
            F.lit(table).alias("table_name"), F.lit(key).alias("key_column"), F.col("est_distinct").cast("long")
        )
        for (table, key), df in columns.items()
    ]
    return reduce(DataFrame.unionByName, rows)
