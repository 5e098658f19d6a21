"""Whole-table jobs over a folder of bank tables.

Each job takes a ``SparkSession`` and the folder holding the Parquet tables
(``bank_clients``, ``bank_clients_prior``, ``bank_accounts``,
``bank_transactions``, ``landing_lines``) and returns a DataFrame. Jobs that
publish nested events return them flattened, one row per document element,
with each change record shown by its new value; jobs that write files or
tables return what they wrote, read back. Outputs go to new folders under the
session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import changes, documents, envelope, households, ledger, profiling, quality, sections
from ledgerline.operators import matching, message_parts
from ledgerline.operators.joins import join_account_transactions, join_clients_accounts
from ledgerline.operators.messages import decode_event_messages, keyed_json_messages, legacy_event_messages, write_messages
from ledgerline.plans import client_events as job
from ledgerline.plans import incremental
from ledgerline.sources.catalog import save_catalog_table
from ledgerline.sources.landing import file_validation_report, land_transactions
from ledgerline.sources.tables import read_bank_sources, read_table, source_transactions
from ledgerline.workspace import work_folder

CLIENT_RECORDS = ["accountIdentifier", "personalDetails", "contactDetails", "addressDetails"]
TRANSACTION_RECORDS = ["accountInformation", "transactionDetails", "transactionTime"]
ACCOUNT_RECORDS = ["districtID", "frequency", "parsedDate"]


def _events(spark: SparkSession, folder: str) -> DataFrame:
    return job.client_events(read_bank_sources(spark, folder))


def client_events(spark: SparkSession, folder: str) -> DataFrame:
    """The flagship: one event per client, shown one row per element.

    The events are written once as JSON Lines, their keyed messages are
    written from those files, and the written events are read back, so
    every row of a client carries the same header as its message.
    """
    out = work_folder(spark, "client-events")
    written, _ = job.publish_once(spark, _events(spark, folder), f"{out}/events", f"{out}/messages")
    return job.show_events(written)


def client_events_json_export(spark: SparkSession, folder: str) -> DataFrame:
    """Events written as JSON Lines to a folder, read back with the event schema."""
    out = work_folder(spark, "client-events-json")
    job.write_events_json(_events(spark, folder), out)
    return job.show_events(job.read_events_json(spark, out))


def client_events_multi_sink(spark: SparkSession, folder: str) -> DataFrame:
    """One run to files and messages; per client the ids and times each sink saw."""
    out = work_folder(spark, "client-events-sinks")
    written, messages = job.publish_once(spark, _events(spark, folder), f"{out}/events", f"{out}/messages")
    return job.multi_sink_check(written, messages)


def save_events_table(spark: SparkSession, folder: str, table: str = "client_events") -> DataFrame:
    """Events saved as a catalog table (replacing it), read back."""
    save_catalog_table(_events(spark, folder), table, path=work_folder(spark, "client-events-table"))
    return job.show_events(spark.read.table(table))


def source_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    src = read_bank_sources(spark, folder)
    return quality.source_row_counts(
        {"accounts": src.accounts, "clients": src.clients, "transactions": src.transactions}
    )


def event_join_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return job.join_coverage(read_bank_sources(spark, folder))


def wrap_change_records(spark: SparkSession, folder: str) -> DataFrame:
    return sections.wrap_change_records(read_bank_sources(spark, folder).accounts, "account_id")


def nest_columns(spark: SparkSession, folder: str) -> DataFrame:
    return sections.nest_columns(read_bank_sources(spark, folder).clients)


def client_sections(spark: SparkSession, folder: str) -> DataFrame:
    packed = sections.client_sections(read_bank_sources(spark, folder).clients)
    return sections.show_records(packed, CLIENT_RECORDS)


def account_sections(spark: SparkSession, folder: str) -> DataFrame:
    return sections.account_sections(read_bank_sources(spark, folder).accounts)


def transaction_sections(spark: SparkSession, folder: str) -> DataFrame:
    packed = sections.transaction_sections(source_transactions(read_bank_sources(spark, folder).transactions))
    return sections.show_records(packed, TRANSACTION_RECORDS)


def repair_clock_times(spark: SparkSession, folder: str) -> DataFrame:
    from ledgerline.functions.clock import repair_clock

    tx = read_bank_sources(spark, folder).transactions
    return tx.select("trans_id", "fulltime", repair_clock("fulltime").alias("repaired"))


def _timestamps(spark: SparkSession, folder: str, roll: bool) -> DataFrame:
    from ledgerline.functions.clock import repair_clock, transaction_timestamp

    tx = read_bank_sources(spark, folder).transactions
    return tx.select(
        "trans_id",
        "date",
        repair_clock("fulltime").alias("repaired"),
        transaction_timestamp("date", "fulltime", roll=roll).alias("transaction_ts"),
    )


def derive_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    return _timestamps(spark, folder, roll=False)


def derive_timestamps_rolled(spark: SparkSession, folder: str) -> DataFrame:
    return _timestamps(spark, folder, roll=True)


def _client_accounts(spark: SparkSession, folder: str) -> DataFrame:
    src = read_bank_sources(spark, folder)
    return join_clients_accounts(
        sections.client_sections(src.clients), sections.account_sections(src.accounts)
    )


def join_clients_accounts_rows(spark: SparkSession, folder: str) -> DataFrame:
    return sections.show_records(_client_accounts(spark, folder), CLIENT_RECORDS + ACCOUNT_RECORDS)


def join_account_transactions_rows(spark: SparkSession, folder: str) -> DataFrame:
    src = read_bank_sources(spark, folder)
    tx = sections.transaction_sections(source_transactions(src.transactions))
    joined = join_account_transactions(_client_accounts(spark, folder), tx)
    return sections.show_records(joined, CLIENT_RECORDS + ACCOUNT_RECORDS + TRANSACTION_RECORDS)


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return job.build_documents(read_bank_sources(spark, folder))


def collect_client_documents(spark: SparkSession, folder: str) -> DataFrame:
    return documents.show_documents(_documents(spark, folder))


def attach_event_metadata(spark: SparkSession, folder: str) -> DataFrame:
    return envelope.attach_event_metadata(_documents(spark, folder)).drop("clientData")


def event_envelope(spark: SparkSession, folder: str) -> DataFrame:
    return job.show_events(_events(spark, folder))


def assign_event_ids(spark: SparkSession, folder: str) -> DataFrame:
    return _events(spark, folder).select("client_id", F.col("eventInfo.eventID").alias("eventID"))


def stamp_event_time(spark: SparkSession, folder: str) -> DataFrame:
    return _events(spark, folder).select("client_id", F.col("eventInfo.eventDateTime").alias("eventDateTime"))


def keyed_json_messages_rows(spark: SparkSession, folder: str) -> DataFrame:
    return keyed_json_messages(_events(spark, folder))


def keyed_json_messages_with_nulls(spark: SparkSession, folder: str) -> DataFrame:
    return keyed_json_messages(_events(spark, folder), keep_nulls=True)


def decode_event_messages_rows(spark: SparkSession, folder: str) -> DataFrame:
    return decode_event_messages(keyed_json_messages(_events(spark, folder)))


def explode_client_documents(spark: SparkSession, folder: str) -> DataFrame:
    return documents.explode_client_documents(_documents(spark, folder))


def legacy_event_format(spark: SparkSession, folder: str, event_type: str = "client-events") -> DataFrame:
    """Events as keyed messages in the old wire format.

    The old event label differs per deployment and is the caller's
    ``event_type``.
    """
    return legacy_event_messages(_documents(spark, folder), event_type)


def key_integrity_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.key_integrity_report(
        {
            "bank_accounts": (read_table(spark, folder, "bank_accounts"), "account_id"),
            "bank_clients": (read_table(spark, folder, "bank_clients"), "client_id"),
            "bank_clients_prior": (read_table(spark, folder, "bank_clients_prior"), "client_id"),
            "bank_transactions": (read_table(spark, folder, "bank_transactions"), "trans_id"),
        }
    )


def clients_without_account(spark: SparkSession, folder: str) -> DataFrame:
    src = read_bank_sources(spark, folder)
    return quality.clients_without_account(src.clients, src.accounts)


def accounts_without_transactions(spark: SparkSession, folder: str) -> DataFrame:
    src = read_bank_sources(spark, folder)
    return quality.accounts_without_transactions(src.accounts, src.transactions, src.clients)


def orphan_transactions(spark: SparkSession, folder: str) -> DataFrame:
    src = read_bank_sources(spark, folder)
    return quality.orphan_transactions(src.transactions, src.accounts, src.clients)


def unreferenced_accounts(spark: SparkSession, folder: str) -> DataFrame:
    src = read_bank_sources(spark, folder)
    return quality.unreferenced_accounts(src.accounts, src.clients, src.transactions)


def shared_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.shared_accounts(read_bank_sources(spark, folder).clients)


def duplicate_account_keys(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_account_keys(read_bank_sources(spark, folder).accounts)


def dedupe_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Current transactions, written as a table and read back."""
    out = work_folder(spark, "transactions-current")
    tx = read_bank_sources(spark, folder).transactions
    quality.dedupe_transactions(tx).write.mode("errorifexists").parquet(out)
    return spark.read.schema(tx.schema).parquet(out)


def clock_repair_audit(spark: SparkSession, folder: str) -> DataFrame:
    return quality.clock_repair_audit(read_bank_sources(spark, folder).transactions)


def invalid_clock_rows(spark: SparkSession, folder: str) -> DataFrame:
    return quality.invalid_clock_rows(read_bank_sources(spark, folder).transactions)


def date_text_audit(spark: SparkSession, folder: str) -> DataFrame:
    return quality.date_text_audit(read_bank_sources(spark, folder).transactions)


def late_transactions(spark: SparkSession, folder: str, max_lag_days: int = 3) -> DataFrame:
    return quality.late_transactions(read_bank_sources(spark, folder).transactions, max_lag_days)


def event_size_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.event_size_profile(_events(spark, folder))


def oversized_events(spark: SparkSession, folder: str, limit_bytes: int = profiling.MESSAGE_LIMIT_BYTES) -> DataFrame:
    return profiling.oversized_events(_events(spark, folder), limit_bytes)


def event_size_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Quantiles of elements per event, from per-client element counts."""
    return profiling.document_size_quantiles(job.document_sizes(read_bank_sources(spark, folder)))


def busiest_accounts_top(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.busiest_accounts(read_bank_sources(spark, folder).transactions, 20)


def busiest_accounts_approx(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.busiest_accounts_approx(read_bank_sources(spark, folder).transactions, 0.01)


def distinct_keys_approx(spark: SparkSession, folder: str) -> DataFrame:
    src = read_bank_sources(spark, folder)
    return profiling.distinct_keys_approx(
        {
            ("bank_transactions", "trans_id"): src.transactions,
            ("bank_transactions", "account_id"): src.transactions,
            ("bank_clients", "client_id"): src.clients,
            ("bank_accounts", "account_id"): src.accounts,
        }
    )


def client_change_records(spark: SparkSession, folder: str) -> DataFrame:
    prior = read_table(spark, folder, "bank_clients_prior")
    current = read_table(spark, folder, "bank_clients")
    return changes.show_change_records(changes.client_change_records(prior, current))


def changed_client_events(spark: SparkSession, folder: str) -> DataFrame:
    """Clients whose document differs between the earlier and the current extract, from both sets of documents."""
    sources = read_bank_sources(spark, folder)
    earlier = job.build_documents(sources.with_clients(read_table(spark, folder, "bank_clients_prior")))
    return changes.documents_differ(earlier, job.build_documents(sources))


def balance_continuity(spark: SparkSession, folder: str) -> DataFrame:
    """Every ledger posting with the balance before it, and whether its own balance follows from that."""
    return ledger.balance_continuity(read_table(spark, folder, "bank_ledger"))


def account_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Every account's statements with opening and closing balance and totals."""
    return ledger.account_statements(read_table(spark, folder, "bank_ledger"), read_table(spark, folder, "bank_accounts"))


def match_acquired_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Clients of the bank taken over, with the clients here who are the same person."""
    return matching.match_acquired_clients(
        read_table(spark, folder, "bank_clients_acquired"), read_table(spark, folder, "bank_clients")
    )


def split_client_events(
    spark: SparkSession, folder: str, limit_bytes: int = profiling.MESSAGE_LIMIT_BYTES
) -> DataFrame:
    """Events published in messages within the size limit, read back and put together again."""
    out = work_folder(spark, "client-events-parts")
    write_messages(message_parts.split_event_messages(_events(spark, folder), limit_bytes), out)
    messages = spark.read.schema("key string, value string").json(out)
    return message_parts.show_parts(message_parts.join_event_parts(messages))


def shared_account_groups(spark: SparkSession, folder: str) -> DataFrame:
    return households.client_households(read_bank_sources(spark, folder).clients)


def client_events_incremental(spark: SparkSession, folder: str, batches_per_run: int = 1200) -> DataFrame:
    """Documents kept current by applying load-day batches in order from a new state."""
    table = incremental.run_incremental(
        spark, read_bank_sources(spark, folder), work_folder(spark, "client-events-state"), batches_per_run
    )
    return documents.show_documents(table.read())


def events_per_load_day(spark: SparkSession, folder: str) -> DataFrame:
    """Message traffic of the daily job: events and elements that each load day's batch republishes."""
    return incremental.events_per_load_day(read_bank_sources(spark, folder))


def _landed(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return land_transactions(
        spark,
        read_table(spark, folder, "landing_lines"),
        work_folder(spark, "transactions-typed"),
        work_folder(spark, "transactions-quarantine"),
    )


def csv_quarantine_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Malformed landed transaction lines with reasons, as written aside."""
    return _landed(spark, folder)[1]


def land_transactions_typed(spark: SparkSession, folder: str) -> DataFrame:
    """Well-formed landed transaction lines, typed, with repaired clock and timestamp."""
    return _landed(spark, folder)[0]


def csv_file_validation_report(spark: SparkSession, folder: str) -> DataFrame:
    return file_validation_report(read_table(spark, folder, "landing_lines"))
