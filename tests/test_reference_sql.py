"""Jobs against DuckDB SQL that states what they return, on the sf0.01 tables
and on the small tables with nulls, repeats and repeated keys."""

from __future__ import annotations

import os

import duckdb
import pytest

from ledgerline import jobs
from ledgerline.reference_sql import reference_sql
from tests.compare import assert_same_rows

JOBS = {
    "repair_clock_times": jobs.repair_clock_times,
    "derive_timestamps": jobs.derive_timestamps,
    "derive_timestamps_rolled": jobs.derive_timestamps_rolled,
    "clock_repair_audit": jobs.clock_repair_audit,
    "invalid_clock_rows": jobs.invalid_clock_rows,
    "date_text_audit": jobs.date_text_audit,
    "late_transactions": jobs.late_transactions,
    "explode_client_documents": jobs.explode_client_documents,
    "decode_event_messages": jobs.decode_event_messages_rows,
    "clients_without_account": jobs.clients_without_account,
    "orphan_transactions": jobs.orphan_transactions,
    "event_join_coverage": jobs.event_join_coverage,
    "events_per_load_day": jobs.events_per_load_day,
    "accounts_without_transactions": jobs.accounts_without_transactions,
    "unreferenced_accounts": jobs.unreferenced_accounts,
    "shared_accounts": jobs.shared_accounts,
    "duplicate_account_keys": jobs.duplicate_account_keys,
    "key_integrity_report": jobs.key_integrity_report,
    "source_row_counts": jobs.source_row_counts,
    "busiest_accounts_top": jobs.busiest_accounts_top,
    "dedupe_transactions": jobs.dedupe_transactions,
    "client_sections": jobs.client_sections,
    "nest_columns": jobs.nest_columns,
    "account_sections": jobs.account_sections,
    "wrap_change_records": jobs.wrap_change_records,
    "transaction_sections": jobs.transaction_sections,
    "join_clients_accounts": jobs.join_clients_accounts_rows,
    "join_account_transactions": jobs.join_account_transactions_rows,
    "collect_client_documents": jobs.collect_client_documents,
    "csv_file_validation_report": jobs.csv_file_validation_report,
    "client_change_records": jobs.client_change_records,
}
TABLES = ["bank_clients", "bank_clients_prior", "bank_accounts", "bank_transactions", "landing_lines"]


@pytest.fixture(scope="module")
def folders(data_dir):
    found = [os.path.join(data_dir, name) for name in ("sf0.01", "odd")]
    assert all(os.path.exists(os.path.join(f, "bank_clients.parquet")) for f in found)
    return found


def _duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        path = os.path.join(folder, f"{table}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    return con


def test_incremental_documents_match_reference_sql(spark, folders):
    for folder in folders:
        actual = jobs.client_events_incremental(spark, folder).toArrow()
        expected = _duckdb(folder).sql(reference_sql("collect_client_documents")).to_arrow_table()
        assert_same_rows(actual, expected)
