"""Typed source tables stored as Parquet.

``read_table(spark, folder, name)`` reads ``<folder>/<name>.parquet``. Parquet
scans are vectorised and take pushed filters and pruned columns from the
plan, so jobs select what they need and Catalyst narrows the read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgerline.schemas import TRANSACTIONS_LAYOUT, layout_columns


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a folder of tables."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class BankSources:
    """The three inputs of the client event job."""

    clients: DataFrame
    accounts: DataFrame
    transactions: DataFrame

    def with_clients(self, clients: DataFrame) -> "BankSources":
        return BankSources(clients, self.accounts, self.transactions)

    def with_transactions(self, transactions: DataFrame) -> "BankSources":
        return BankSources(self.clients, self.accounts, transactions)


def source_transactions(transactions: DataFrame) -> DataFrame:
    """Only the 17 positional source columns; load columns are dropped."""
    return transactions.select(*layout_columns(TRANSACTIONS_LAYOUT))


def read_bank_sources(
    spark: SparkSession,
    folder: str,
    clients: str = "bank_clients",
    accounts: str = "bank_accounts",
    transactions: str = "bank_transactions",
) -> BankSources:
    """Clients, accounts and transactions from a folder of Parquet tables."""
    return BankSources(
        read_table(spark, folder, clients),
        read_table(spark, folder, accounts),
        read_table(spark, folder, transactions),
    )
