"""Households: clients linked through shared accounts, directly or via chains.

Each account contributes a star: one edge from every holder to the account's
smallest holder, never all pairs of holders. Households are the connected
components of these edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.components import connected_components, join_apart


def client_households(clients: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """``client_id``, ``group_id`` (smallest client id of its group), ``group_size``.

    ``max_rounds`` only guards against runaway loops.
    """
    nodes = clients.where(F.col("client_id").isNotNull()).select("client_id").distinct()
    held = clients.where(F.col("client_id").isNotNull() & F.col("acc_id").isNotNull()).select("client_id", "acc_id")
    centres = held.groupBy("acc_id").agg(F.min("client_id").alias("dst"))
    edges = join_apart(held, centres, "acc_id").select(F.col("client_id").alias("src"), "dst")
    labels = nodes.join(connected_components(edges, max_rounds), F.col("client_id") == F.col("node"), "left").select(
        "client_id", F.coalesce("component", "client_id").alias("group_id")
    )
    sizes = labels.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return join_apart(labels, sizes, "group_id").select("client_id", "group_id", "group_size")
