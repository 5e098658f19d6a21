"""Change detection between two client extracts.

An extract is a full snapshot of the clients file. Comparing two snapshots
yields insert, update and delete change records per section, and tells which
clients' event documents change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.event_schema import ADDRESS_TYPE, CONTACT_TYPE, PERSONAL_TYPE
from ledgerline.functions.records import DELETE, INSERT, UPDATE, change_record, nest, typed_null
from ledgerline.operators.sections import CLIENT_ADDRESS, CLIENT_CONTACT, CLIENT_PERSONAL, CLIENT_SECTIONS

CONFLICT = "CONFLICT"
COMPARED_SECTIONS = {
    "personalDetails": CLIENT_PERSONAL,
    "contactDetails": CLIENT_CONTACT,
    "addressDetails": CLIENT_ADDRESS,
}


def _identities(extract: DataFrame, side: str) -> DataFrame:
    """Per (client_id, acc_id): distinct row count and the sections of one row."""
    rows = extract.where(F.col("client_id").isNotNull()).distinct()
    return rows.groupBy("client_id", "acc_id").agg(
        F.count(F.lit(1)).alias(f"{side}_rows"),
        *[F.first(nest(mapping)).alias(f"{side}_{name}") for name, mapping in COMPARED_SECTIONS.items()],
    )


def client_change_records(prior: DataFrame, current: DataFrame) -> DataFrame:
    """Change records per client identity ``(client_id, acc_id)``.

    Exact repeats count once and a null ``acc_id`` is a value. An identity with
    more than one distinct row in either snapshot is a ``CONFLICT`` with null
    records; otherwise ``INSERT``, ``DELETE``, or ``UPDATE`` carrying only the
    differing sections. Unchanged identities give no row.
    """
    old = _identities(prior, "old")
    new = _identities(current, "new").withColumnsRenamed({"client_id": "_cid", "acc_id": "_aid"})
    both = old.join(
        new,
        (F.col("client_id") == F.col("_cid")) & F.col("acc_id").eqNullSafe(F.col("_aid")),
        "full",
    )
    in_old, in_new = F.col("old_rows").isNotNull(), F.col("new_rows").isNotNull()
    differs = {name: ~F.col(f"old_{name}").eqNullSafe(F.col(f"new_{name}")) for name in COMPARED_SECTIONS}
    any_differs = differs["personalDetails"] | differs["contactDetails"] | differs["addressDetails"]
    operation = (
        F.when((F.col("old_rows") > 1) | (F.col("new_rows") > 1), CONFLICT)
        .when(in_new & ~in_old, INSERT)
        .when(in_old & ~in_new, DELETE)
        .when(any_differs, UPDATE)
    )
    tagged = both.select(
        F.coalesce("client_id", "_cid").alias("client_id"),
        F.when(in_old, F.col("acc_id")).otherwise(F.col("_aid")).alias("acc_id"),
        operation.alias("operation"),
        *[F.col(f"old_{n}") for n in COMPARED_SECTIONS],
        *[F.col(f"new_{n}") for n in COMPARED_SECTIONS],
        *[differs[n].alias(f"_diff_{n}") for n in COMPARED_SECTIONS],
    ).where(F.col("operation").isNotNull())

    def record(name: str) -> Column:
        new_v, old_v = F.col(f"new_{name}"), F.col(f"old_{name}")
        op = F.col("operation")
        carried = (
            F.when(op == INSERT, change_record(new_v, op, typed_null(old_v)))
            .when(op == DELETE, change_record(typed_null(new_v), op, old_v))
            .when((op == UPDATE) & F.col(f"_diff_{name}"), change_record(new_v, op, old_v))
        )
        return carried.alias(name)

    return tagged.select("client_id", "acc_id", "operation", *[record(n) for n in COMPARED_SECTIONS])


SECTION_TYPES = {
    "personalDetails": PERSONAL_TYPE,
    "contactDetails": CONTACT_TYPE,
    "addressDetails": ADDRESS_TYPE,
}


def show_change_records(changes: DataFrame) -> DataFrame:
    """Each record split into ``<section>_new`` and ``<section>_old`` columns.

    Values take the event schema's section types, whose fields are all
    nullable, since either side may be absent.
    """
    parts = []
    for name in COMPARED_SECTIONS:
        kind = SECTION_TYPES[name]
        parts.append(F.col(name).getField("newValue").cast(kind).alias(f"{name}_new"))
        parts.append(F.col(name).getField("oldValue").cast(kind).alias(f"{name}_old"))
    return changes.select("client_id", "acc_id", "operation", *parts)


def _document_fingerprint(extract: DataFrame, side: str) -> DataFrame:
    """Per client: the sorted multiset of its rows over the columns documents use."""
    used = [nest(mapping).alias(name) for name, mapping in CLIENT_SECTIONS.items()]
    return extract.groupBy("client_id").agg(F.sort_array(F.collect_list(F.struct(*used))).alias(side))


def changed_client_documents(prior: DataFrame, current: DataFrame) -> DataFrame:
    """Clients whose event document differs between two client extracts.

    Accounts and transactions are the same for both documents, and every
    client row contributes at least one element carrying all of its used
    columns, so two documents are equal exactly when the client's rows are
    equal as multisets over those columns. Comparing the rows therefore gives
    the same answer as building and comparing both documents, without joining
    the transactions twice. ``change`` is ``new``, ``removed`` or ``changed``;
    null client ids form one group.
    """
    old = _document_fingerprint(prior, "old")
    new = _document_fingerprint(current, "new").withColumnRenamed("client_id", "_cid")
    both = old.join(new, F.col("client_id").eqNullSafe(F.col("_cid")), "full")
    old_present = F.col("old").isNotNull()
    new_present = F.col("new").isNotNull()
    change = (
        F.when(new_present & ~old_present, "new")
        .when(old_present & ~new_present, "removed")
        .when(~F.col("old").eqNullSafe(F.col("new")), "changed")
    )
    return both.select(
        F.when(old_present, F.col("client_id")).otherwise(F.col("_cid")).alias("client_id"),
        change.alias("change"),
    ).where(F.col("change").isNotNull())


def documents_differ(old_docs: DataFrame, new_docs: DataFrame) -> DataFrame:
    """Direct comparison of two document tables (``client_id``, ``clientData``)."""
    new = new_docs.withColumnsRenamed({"client_id": "_cid", "clientData": "_new"})
    both = old_docs.join(new, F.col("client_id").eqNullSafe(F.col("_cid")), "full")
    old_present = F.col("clientData").isNotNull()
    new_present = F.col("_new").isNotNull()
    change = (
        F.when(new_present & ~old_present, "new")
        .when(old_present & ~new_present, "removed")
        .when(~F.col("clientData").eqNullSafe(F.col("_new")), "changed")
    )
    return both.select(
        F.when(old_present, F.col("client_id")).otherwise(F.col("_cid")).alias("client_id"),
        change.alias("change"),
    ).where(F.col("change").isNotNull())
