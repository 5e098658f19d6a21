"""Catalog tables as sources and sinks.

Table names go through the catalog API as identifiers; they are never pasted
into SQL text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_catalog_table(spark: SparkSession, name: str) -> DataFrame:
    """Every row and column of a catalog table, as stored."""
    return spark.read.table(name)


def save_catalog_table(df: DataFrame, name: str, path: str | None = None, fmt: str = "parquet") -> None:
    """Create or replace a catalog table from a DataFrame.

    With ``path`` the table is external and its files live there (on a
    cluster, a shared folder); otherwise in the session's warehouse.
    """
    writer = df.write.mode("overwrite").format(fmt)
    if path is not None:
        writer = writer.option("path", path)
    writer.saveAsTable(name)
