"""Catalog tables updated by switching between immutable version folders.

An update never rewrites files in place: it writes the new contents to a
fresh folder under the table's root, then repoints the catalog entry with one
metadata change. Readers see the old or the new version, never a mix; a run
that dies before the switch leaves the table untouched, and the new contents
may read from the current version while they are written. Superseded version
folders are left for the caller's retention policy.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _new_version_path(root: str) -> str:
    return f"{root.rstrip('/')}/version-{uuid.uuid4().hex}"


def create_versioned_table(spark: SparkSession, name: str, root: str, df: DataFrame) -> str:
    """Create (or repoint) ``name`` as an external Parquet table holding ``df``."""
    path = _new_version_path(root)
    df.write.mode("errorifexists").parquet(path)
    if spark.catalog.tableExists(name):
        _repoint(spark, name, path)
    else:
        spark.catalog.createTable(name, path=path, source="parquet")
    return path


def replace_versioned_table(spark: SparkSession, name: str, root: str, df: DataFrame) -> str:
    """Write ``df`` as the table's next version and switch the table to it.

    The catalog keeps the table's schema, so a version must have the same
    columns and types.
    """
    current = spark.read.table(name).schema
    if [(f.name, f.dataType) for f in current] != [(f.name, f.dataType) for f in df.schema]:
        raise ValueError(f"new version of {name} does not match its schema {current.simpleString()}")
    path = _new_version_path(root)
    df.write.mode("errorifexists").parquet(path)
    _repoint(spark, name, path)
    return path


def _repoint(spark: SparkSession, name: str, path: str) -> None:
    # Name and path are bound parameters, never pasted into the statement.
    spark.sql("ALTER TABLE IDENTIFIER(:name) SET LOCATION :path", args={"name": name, "path": path})
    spark.catalog.refreshTable(name)
