"""Event header: identity, type, schema version and emission time.

The header is built from literals and two built-in nondeterministic
expressions, ``uuid()`` and ``current_timestamp()``; no join and no Python
runs. Both change between actions, so a run that feeds several sinks must
materialise its events once and publish from the written data (see
``ledgerline.plans.client_events.publish_once``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_EVENT_TYPE = "client-events"
MAJOR_SCHEMA_VERSION = 1
MINOR_SCHEMA_VERSION = 0
EVENT_TIME_PATTERN = "yyyy-MM-dd HH:mm:ssZ"


def random_event_id() -> Column:
    """A random version-4 UUID string per row."""
    return F.expr("uuid()")


def emission_time() -> Column:
    """The query's start instant in the session zone, e.g. ``2020-01-02 03:04:05+0000``.

    ``current_timestamp()`` is fixed once per query, so every row of an action
    gets the same text.
    """
    return F.date_format(F.current_timestamp(), EVENT_TIME_PATTERN)


def event_metadata(event_type: str = DEFAULT_EVENT_TYPE) -> list[Column]:
    """The constant type and schema-version columns of every event."""
    return [
        F.lit(event_type).alias("eventType"),
        F.lit(MAJOR_SCHEMA_VERSION).cast("long").alias("majorSchemaVersion"),
        F.lit(MINOR_SCHEMA_VERSION).cast("long").alias("minorSchemaVersion"),
    ]


def attach_event_metadata(documents: DataFrame, event_type: str = DEFAULT_EVENT_TYPE) -> DataFrame:
    """Add the constant event type and schema version to each document row.

    Literal columns, not a join with a one-row table: the row count cannot
    change and the plan needs no broadcast.
    """
    return documents.select("client_id", *event_metadata(event_type), "clientData")


def event_envelope(
    documents: DataFrame,
    event_type: str = DEFAULT_EVENT_TYPE,
    event_id: Column | None = None,
    event_time: Column | None = None,
    id_field: str = "eventID",
) -> DataFrame:
    """Put ``eventInfo`` in front of each client document.

    Callers may supply the id expression (for example one derived from the
    key, so that reruns are idempotent for consumers) and the clock.
    """
    info = F.struct(
        (random_event_id() if event_id is None else event_id).alias(id_field),
        *event_metadata(event_type),
        (emission_time() if event_time is None else event_time).alias("eventDateTime"),
    )
    return documents.select(info.alias("eventInfo"), "client_id", "clientData")


def event_info_columns(events: DataFrame) -> list[Column]:
    """The ``eventInfo`` fields as top-level columns, in header order."""
    fields = events.schema["eventInfo"].dataType.fieldNames()
    return [F.col("eventInfo").getField(f).alias(f) for f in fields]
