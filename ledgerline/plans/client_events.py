"""The client event job: three tables in, one nested, versioned event per client.

    clients ----- sections --+
                             +- left join -+
    accounts ---- sections --+             +- left join - collect per client - envelope
    transactions - clock repair - sections -+

The job is a plan of DataFrame steps; nothing is collected to the driver and
no Python runs per row. Only the pairs of client and account are stored first,
as small files, so that transactions find their holders without a shuffle.
Shuffles: the client-account join (AQE broadcasts the account side at run time
when it is measured small) and the grouping on ``client_id``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.event_schema import EVENT_SCHEMA
from ledgerline.operators.documents import collect_client_documents, collect_documents_by_account, show_documents
from ledgerline.operators.envelope import DEFAULT_EVENT_TYPE, event_envelope, event_info_columns
from ledgerline.operators.joins import account_holders, join_account_transactions, join_clients_accounts
from ledgerline.operators.messages import FILE_OPTIONS, JSON_OPTIONS, keyed_json_messages, write_messages
from ledgerline.operators.sections import account_sections, client_sections, transaction_sections
from ledgerline.sources.tables import BankSources, source_transactions
from ledgerline.workspace import cut_lineage


# Rows that a task collects into documents, on average, and holds in memory.
ROWS_PER_TASK = 100_000


@dataclass(frozen=True)
class EventOptions:
    """Knobs of the event job; the defaults are the current wire format."""

    event_type: str = DEFAULT_EVENT_TYPE
    roll_past_midnight: bool = False
    strict_clock: bool = False
    # Collect transactions per account before grouping by client (smaller
    # final shuffle); False joins first and collects the joined rows.
    collect_by_account: bool = False


def joined_rows(sources: BankSources, options: EventOptions = EventOptions()) -> DataFrame:
    """Client, account and transaction sections joined: one row per document element."""
    clients = client_sections(sources.clients)
    accounts = account_sections(sources.accounts)
    transactions = transaction_sections(
        source_transactions(sources.transactions), options.roll_past_midnight, options.strict_clock
    )
    return join_account_transactions(join_clients_accounts(clients, accounts), transactions)


def build_documents(
    sources: BankSources, options: EventOptions = EventOptions(), only_transactions: bool = False, tasks: int | None = None
) -> DataFrame:
    """``client_id`` and ordered ``clientData``, one row per distinct client id.

    With ``only_transactions`` elements without a transaction are left out,
    and so are clients who have no others. ``tasks`` is the number of tasks
    that clients are dealt out to; by default it follows from the rows.
    """
    client_accounts = join_clients_accounts(client_sections(sources.clients), account_sections(sources.accounts))
    transactions = transaction_sections(
        source_transactions(sources.transactions), options.roll_past_midnight, options.strict_clock
    )
    if options.collect_by_account and not only_transactions:
        documents = collect_documents_by_account(client_accounts, transactions)
        return documents.repartition(tasks, "client_id") if tasks else documents
    holders, strategy = account_holders(client_accounts)
    joined = join_account_transactions(holders, transactions, strategy)
    tasks = tasks or document_tasks(holders, sources.transactions, strategy)
    return collect_client_documents(joined.where("has_transaction") if only_transactions else joined, client_accounts, tasks)


def document_tasks(holders: DataFrame, transactions: DataFrame, strategy: str) -> int:
    """How many tasks collect the documents: more for more rows, so that what a task holds does not grow with them.

    Only the account ids of the transactions are read, to count those that reach a client.
    """
    rows = holders.count() + transactions.select("account_id").join(holders.hint(strategy), "account_id").count()
    return max(holders.sparkSession.sparkContext.defaultParallelism, -(-rows // ROWS_PER_TASK))


def client_events(
    sources: BankSources,
    options: EventOptions = EventOptions(),
    event_id: Column | None = None,
    event_time: Column | None = None,
) -> DataFrame:
    """One event per client: ``eventInfo``, ``client_id``, ``clientData``."""
    return event_envelope(build_documents(sources, options), options.event_type, event_id, event_time)


def show_events(events: DataFrame) -> DataFrame:
    """One row per element with the client's header fields repeated on each."""
    return show_documents(events, *event_info_columns(events))


def write_events_json(events: DataFrame, folder: str) -> None:
    """Write events as gzipped JSON Lines part files, replacing the folder's content.

    Null fields are written explicitly, dates as ``yyyy-MM-dd`` and
    timestamps as ISO-8601 in UTC. Every task writes its own part file; no
    row passes through the driver.
    """
    (
        events.write.mode("overwrite")
        .options(**JSON_OPTIONS, **FILE_OPTIONS)
        .option("ignoreNullFields", "false")
        .json(folder)
    )


def read_events_json(spark: SparkSession, folder: str) -> DataFrame:
    """Events written by :func:`write_events_json`, with the nested event schema."""
    return spark.read.schema(EVENT_SCHEMA).options(**JSON_OPTIONS).json(folder)


def publish_once(
    spark: SparkSession, events: DataFrame, folder: str, messages_folder: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Materialise one run's events and derive every sink from the written data.

    Event ids and times are drawn when the plan executes, so computing the
    events again for a second sink would give new ones. Writing them once and
    reading the files back gives every consumer the same ``eventInfo``.
    With ``messages_folder`` the keyed messages are written there as JSON
    Lines too (replacing earlier output). Returns the written events and
    their keyed messages.
    """
    write_events_json(events, folder)
    written = read_events_json(spark, folder)
    messages = keyed_json_messages(written)
    if messages_folder is not None:
        write_messages(messages, messages_folder, "overwrite")
        messages = spark.read.schema("key string, value string").json(messages_folder)
    return written, messages


def multi_sink_check(written: DataFrame, messages: DataFrame) -> DataFrame:
    """Per client: the event id and time in the files and in the messages."""
    from ledgerline.operators.messages import parse_event_messages

    parsed = parse_event_messages(messages).select(
        F.col("event.client_id").alias("_client"),
        F.col("event.eventInfo.eventID").alias("message_event_id"),
        F.col("event.eventInfo.eventDateTime").alias("message_event_time"),
    )
    files = written.select(
        "client_id",
        F.col("eventInfo.eventID").alias("file_event_id"),
        F.col("eventInfo.eventDateTime").alias("file_event_time"),
    )
    return files.join(parsed, files["client_id"].eqNullSafe(parsed["_client"]), "full").select(
        F.coalesce("client_id", "_client").alias("client_id"),
        "file_event_id",
        "message_event_id",
        "file_event_time",
        "message_event_time",
    )


def _rows_per_account(transactions: DataFrame) -> DataFrame:
    return transactions.groupBy("account_id").agg(F.count(F.lit(1)).alias("_tx"))


def _client_row_sizes(sources: BankSources, counts: DataFrame) -> DataFrame:
    """For each client row, the elements it adds to its document and what its account lacks.

    An account row contributes its account's transaction count (at least one
    element), a client row the sum over its matching account rows (one
    element when none matches). ``counts`` holds the transaction rows per account.
    """
    known = (
        sources.accounts.where(F.col("account_id").isNotNull())
        .groupBy(F.col("account_id").alias("_account"))
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    counted = known.join(
        counts.withColumnRenamed("account_id", "_counted"), F.col("_account") == F.col("_counted"), "left"
    ).select("_account", "_rows", "_tx")
    return sources.clients.join(counted, F.col("acc_id") == F.col("_account"), "left").select(
        "client_id",
        F.coalesce(F.col("_rows") * F.coalesce(F.col("_tx"), F.lit(1)), F.lit(1)).alias("n"),
        F.col("_account").isNull().alias("no_account"),
        (F.col("_account").isNotNull() & F.col("_tx").isNull()).alias("no_transactions"),
    )


def document_sizes(sources: BankSources) -> DataFrame:
    """``client_id`` and ``n``, the number of elements of each client's document.

    Computed from counts, not from joined rows: transactions are only counted
    per account, which combines map-side, so no section crosses a shuffle.
    """
    rows = _client_row_sizes(sources, _rows_per_account(sources.transactions))
    return rows.groupBy("client_id").agg(F.sum("n").cast("long").alias("n"))


def join_coverage(sources: BankSources) -> DataFrame:
    """How the job's joins cover the inputs, as one row of counts.

    The transactions are read once, to count them per account; every figure
    comes from these counts.
    """
    from ledgerline.operators.quality import distinct_keys

    counts = cut_lineage(_rows_per_account(sources.transactions))
    per_client = _client_row_sizes(sources, counts).groupBy("client_id").agg(
        F.sum("n").alias("n"),
        F.count_if("no_account").alias("no_account"),
        F.count_if("no_transactions").alias("no_transactions"),
    )
    total = lambda column: F.coalesce(F.sum(column), F.lit(0)).cast("long")
    reachable = distinct_keys(sources.clients, "acc_id", "_held").join(
        distinct_keys(sources.accounts, "account_id", "_known"), F.col("_held") == F.col("_known"), "left_semi"
    )
    orphans = counts.join(reachable, F.col("account_id") == F.col("_held"), "left_anti").agg(total("_tx"))
    return per_client.agg(
        F.count(F.lit(1)).alias("events"),
        total("n").alias("elements"),
        F.max("n").cast("int").alias("longest"),
        total("no_account").alias("clients_without_account"),
        total("no_transactions").alias("clients_without_transactions"),
    ).select("*", orphans.scalar().alias("transactions_without_event"))


def client_events_from_csv(
    spark: SparkSession,
    clients_path: str | list[str],
    accounts_path: str | list[str],
    transactions_path: str | list[str],
    out_folder: str,
    options: EventOptions = EventOptions(),
) -> DataFrame:
    """Run the event job on landed CSV files and write the events as JSON Lines.

    Each path is a folder, glob or list of header-led CSV files in its
    source's fixed layout. Returns the written events, read back.
    """
    from ledgerline.sources.csv_files import read_accounts_csv, read_clients_csv, read_transactions_csv

    sources = BankSources(
        read_clients_csv(spark, clients_path),
        read_accounts_csv(spark, accounts_path),
        read_transactions_csv(spark, transactions_path),
    )
    write_events_json(client_events(sources, options), out_folder)
    return read_events_json(spark, out_folder)
