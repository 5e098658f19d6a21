"""Collect joined rows into one ordered document per client, and flatten back.

A document is ``clientData``: one nine-section element per joined row, repeats
kept. A client row without transactions still contributes one element (with
null sections), so a document is never empty and its size is not a
transaction count. Rows with a null ``client_id`` form one document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.records import change_record, new_value

ELEMENT_FIELDS = [
    "accountIdentifier",
    "personalDetails",
    "contactDetails",
    "addressDetails",
    "frequency",
    "parsedDate",
    "accountInformation",
    "transactionDetails",
    "transactionTime",
]
TRANSACTION_FIELDS = ELEMENT_FIELDS[6:]


def element_sort_key(element: Column) -> Column:
    """Order of elements inside a document, nulls first at every level.

    Account identifier, then transaction time, then transaction id, then the
    whole element as a tie-breaker, so the order is total and a document does
    not depend on partitioning or input order.
    """
    return F.struct(
        element.getField("accountIdentifier").getField("newValue").alias("account"),
        element.getField("transactionTime").getField("newValue").getField("transactionDatetime").alias("at"),
        element.getField("transactionDetails").getField("newValue").getField("trans_id").alias("trans_id"),
        element.alias("element"),
    )


def packed_sections() -> Column:
    """The values of a client-account row's sections, with ``has_account`` telling an absent section from one without a value."""
    return F.struct(
        *[new_value(f).alias(f) for f in ELEMENT_FIELDS[:4]],
        F.col("frequency").getField("operation").isNotNull().alias("has_account"),
        *[new_value(f).alias(f) for f in ("frequency", "parsedDate")],
    )


def packed_transaction() -> Column:
    """The values of a transaction's sections."""
    return F.struct(*[new_value(f).alias(f) for f in TRANSACTION_FIELDS])


def packed_element(sections: Column, transaction: Column) -> Column:
    """An element's values without the change records around them, in the order of :func:`element_sort_key`.

    Every record of a document is an insert, so its value says all. The three
    keys stand first and the values follow in the element's own order.
    """
    return F.struct(
        sections.getField("accountIdentifier").alias("accountIdentifier"),
        transaction.getField("transactionTime").getField("transactionDatetime").alias("_at"),
        transaction.getField("transactionDetails").getField("trans_id").alias("_trans_id"),
        *[sections.getField(f).alias(f) for f in ("personalDetails", "contactDetails", "addressDetails", "has_account", "frequency", "parsedDate")],
        *[transaction.getField(f).alias(f) for f in TRANSACTION_FIELDS],
    )


def unpacked_element(packed: Column) -> Column:
    """The element of :func:`packed_element`, with its change records."""

    def record(field: str) -> Column:
        value = packed.getField(field)
        if field in ("frequency", "parsedDate"):
            return F.when(packed.getField("has_account"), change_record(value))
        return F.when(value.isNotNull(), change_record(value)) if field in TRANSACTION_FIELDS else change_record(value)

    return F.struct(*[record(f).alias(f) for f in ELEMENT_FIELDS])


def collect_client_documents(
    joined: DataFrame, client_accounts: DataFrame | None = None, tasks: int | None = None
) -> DataFrame:
    """One row per ``client_id`` with its ordered ``clientData`` array.

    ``joined`` holds one row per element. With ``client_accounts`` its rows
    need no client and account sections: they name a client and an account
    (``client_id``, ``account_id``), and every row of ``client_accounts`` for
    these two gives an element with each of them. A client's sections are then
    shuffled and held once, not once per transaction. ``tasks`` is then the
    number of tasks that clients are dealt out to; by default Spark chooses it.

    The grouping shuffle is on ``client_id``; the sort happens inside each
    group's array, so no global sort is needed. Elements are shuffled, held and
    sorted as bare values and get their change records last, which keeps the
    memory of a task small. A document's size is bounded by
    its client's transactions, which is the limit ``oversized_events`` reports.
    """
    if client_accounts is None:
        packed = joined.select("client_id", packed_element(packed_sections(), packed_transaction()).alias("_element"))
        collected = packed.groupBy("client_id").agg(F.collect_list("_element").alias("_elements"))
    else:
        collected = _elements_by_account(joined, client_accounts, tasks).where(F.size("_elements") > 0)
    return collected.select("client_id", F.transform(F.sort_array("_elements"), unpacked_element).alias("clientData"))


def _elements_by_account(joined: DataFrame, client_accounts: DataFrame, tasks: int | None) -> DataFrame:
    """``client_id`` and its packed elements, from transactions and sections that meet per client and account."""
    keys = ["client_id", "account_id"]
    rows = joined.select(*keys, packed_transaction().alias("_transaction"))
    sections = client_accounts.select(*keys, packed_sections().alias("_sections"))
    both = rows.unionByName(sections, allowMissingColumns=True)
    # Dealt out by client, both groupings find their rows in place.
    dealt = both.repartition("client_id") if tasks is None else both.repartition(tasks, "client_id")
    per_account = dealt.groupBy(*keys).agg(
        F.collect_list("_transaction").alias("transactions"), F.collect_list("_sections").alias("sections")
    )
    accounts = per_account.groupBy("client_id").agg(F.collect_list(F.struct("sections", "transactions")).alias("_accounts"))

    def elements(account: Column) -> Column:
        of_row = lambda s: F.transform(account.getField("transactions"), lambda t: packed_element(s, t))
        return F.flatten(F.transform(account.getField("sections"), of_row))

    return accounts.select("client_id", F.flatten(F.transform("_accounts", elements)).alias("_elements"))


def element_columns(element: Column) -> list[Column]:
    """Each section of an element by its new value, plus the presence flags."""
    return [
        *[element.getField(f).getField("newValue").alias(f) for f in ELEMENT_FIELDS],
        element.getField("frequency").isNotNull().alias("has_account"),
        element.getField("transactionDetails").isNotNull().alias("has_transaction"),
    ]


def show_documents(documents: DataFrame, *carried: str | Column) -> DataFrame:
    """Flatten documents to one row per element: ``client_id``, ``pos`` and sections.

    ``carried`` columns of the document row are repeated on each of its
    elements, between ``pos`` and the sections.
    """
    exploded = documents.select(
        "client_id",
        F.posexplode("clientData").alias("pos", "_element"),
        *carried,
    )
    return exploded.select("client_id", "pos", *exploded.columns[3:], *element_columns(F.col("_element")))


def explode_client_documents(documents: DataFrame) -> DataFrame:
    """Flat consumer view: one row per element with its main scalar values."""
    e = F.col("_element")
    return documents.select("client_id", F.posexplode("clientData").alias("pos", "_element")).select(
        "client_id",
        "pos",
        e.getField("accountIdentifier").getField("newValue").alias("account_id"),
        e.getField("frequency").getField("newValue").alias("frequency"),
        e.getField("parsedDate").getField("newValue").alias("parsed_date"),
        e.getField("transactionDetails").getField("newValue").getField("trans_id").alias("trans_id"),
        e.getField("transactionDetails").getField("newValue").getField("transactionAmount").alias("amount"),
        e.getField("accountInformation").getField("newValue").getField("accountBalance").alias("balance"),
        e.getField("transactionTime").getField("newValue").getField("transactionTime").alias("transaction_time"),
        e.getField("transactionTime").getField("newValue").getField("transactionDatetime").alias("transaction_ts"),
    )


def collect_documents_by_account(client_accounts: DataFrame, transactions: DataFrame) -> DataFrame:
    """The same documents as :func:`collect_client_documents` over the joined
    rows, built by collecting transactions per account first.

    Transactions of accounts that some client row holds are grouped per
    account; each client-account row then joins its account's list and the
    rows group by client, where the lists expand into elements. A client's
    sections cross the final shuffle once per client-account row instead of
    once per transaction. Accounts no client holds are dropped before the
    grouping, so an unheld account with a large share of the rows never forms
    a list. A held account's list is bounded by its holders' documents.
    """
    tx_fields = ["accountInformation", "transactionDetails", "transactionTime"]
    key = F.col("accountInformation").getField("newValue").getField("account_id")
    held = (
        client_accounts.select(F.col("account_id").alias("_held"))
        .where(F.col("_held").isNotNull())
        .distinct()
    )
    per_account = (
        transactions.select(key.alias("_account"), F.struct(*tx_fields).alias("_tx"))
        .join(held, F.col("_account") == F.col("_held"), "left_semi")
        .groupBy("_account")
        .agg(F.collect_list("_tx").alias("_txs"))
    )
    rows = client_accounts.join(per_account, F.col("account_id") == F.col("_account"), "left")
    head = ["accountIdentifier", "personalDetails", "contactDetails", "addressDetails", "frequency", "parsedDate"]

    def element(tx):
        return F.struct(*[F.col(h).alias(h) for h in head], *[tx.getField(f).alias(f) for f in tx_fields])

    placeholder = F.struct(
        *[F.col(h).alias(h) for h in head],
        *[F.lit(None).cast(transactions.schema[f].dataType).alias(f) for f in tx_fields],
    )
    expanded = F.when(F.col("_txs").isNull(), F.array(placeholder)).otherwise(F.transform("_txs", element))
    return rows.groupBy("client_id").agg(
        F.transform(
            F.sort_array(F.flatten(F.collect_list(F.transform(expanded, element_sort_key)))),
            lambda k: k.getField("element"),
        ).alias("clientData")
    )
