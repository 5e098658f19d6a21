"""Keyed JSON messages: encoding, decoding and the old wire format.

Messages are ``(key, value)`` pairs, the shape a message-topic writer expects:
the client id as key and the whole event as a JSON object. Encoding runs as
``to_json`` inside the executors, so events never pass through the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DateType, StructType, TimestampType

from ledgerline.event_schema import EVENT_SCHEMA

# Timestamps are written as ISO-8601 in UTC whatever the session zone.
JSON_OPTIONS = {"timeZone": "UTC"}
# Events repeat their client's sections and field names, so gzip shrinks their files to a small part.
FILE_OPTIONS = {"compression": "gzip"}


def event_json(events: DataFrame, keep_nulls: bool = False) -> Column:
    """The whole event as one JSON object, fields in schema order.

    By default null fields are omitted at every level, so ``oldValue`` never
    appears; with ``keep_nulls`` every field is written, nulls as JSON null.
    """
    options = dict(JSON_OPTIONS)
    if keep_nulls:
        options["ignoreNullFields"] = "false"
    return F.to_json(F.struct(*[F.col(c) for c in events.columns]), options)


def keyed_json_messages(events: DataFrame, keep_nulls: bool = False) -> DataFrame:
    """``key`` = ``client_id``, ``value`` = the event as JSON."""
    return events.select(
        F.col("client_id").alias("key"),
        event_json(events, keep_nulls).alias("value"),
    )


def write_messages(messages: DataFrame, folder: str, mode: str = "errorifexists") -> None:
    """Write keyed messages as gzipped JSON Lines, which Spark reads like plain ones."""
    messages.write.mode(mode).options(**FILE_OPTIONS).json(folder)


def parse_event_messages(messages: DataFrame, schema: StructType = EVENT_SCHEMA) -> DataFrame:
    """Parse message values back into events; omitted fields read as null."""
    return messages.select("key", F.from_json("value", schema, JSON_OPTIONS).alias("event"))


def decode_event_messages(messages: DataFrame) -> DataFrame:
    """Consumer-side check of messages: key, parsed client id, type and size."""
    parsed = parse_event_messages(messages)
    return parsed.select(
        "key",
        F.col("event.client_id").alias("client_id"),
        F.col("event.eventInfo.eventType").alias("event_type"),
        F.size("event.clientData").alias("elements"),
    )


def positional_json(value: Column, data_type: DataType) -> Column:
    """Encode a value in the old wire format.

    Structs become positional arrays, dates and timestamps epoch
    milliseconds, nulls JSON null; built from column expressions over the
    schema, so encoding stays in the JVM.
    """
    if isinstance(data_type, StructType):
        parts = [positional_json(value.getField(f.name), f.dataType) for f in data_type.fields]
        body = F.concat(F.lit("["), F.concat_ws(",", *parts), F.lit("]"))
    elif isinstance(data_type, ArrayType):
        inner = F.transform(value, lambda x: positional_json(x, data_type.elementType))
        body = F.concat(F.lit("["), F.array_join(inner, ",", "null"), F.lit("]"))
    elif isinstance(data_type, DateType):
        body = (F.unix_date(value).cast("long") * 86400000).cast("string")
    elif isinstance(data_type, TimestampType):
        body = F.unix_millis(value).cast("string")
    else:
        # to_json of a one-element array escapes strings and formats numbers
        # as JSON; the brackets are stripped to keep the scalar.
        text = F.to_json(F.array(value), JSON_OPTIONS)
        body = F.substring(text, F.lit(2), F.length(text) - 2)
    return F.coalesce(F.when(value.isNotNull(), body), F.lit("null"))


def legacy_event_messages(
    documents: DataFrame,
    event_type: str,
    event_id: Column | None = None,
    event_time: Column | None = None,
) -> DataFrame:
    """Events in the old wire format, as keyed messages.

    The old format names the id field ``evnetID`` and carries the old event
    label, which the caller supplies. Top-level fields are named; every
    nested struct is a positional array; dates and timestamps are epoch
    milliseconds (negative before 1970).
    """
    from ledgerline.operators.envelope import event_envelope

    events = event_envelope(documents, event_type, event_id, event_time, id_field="evnetID")
    fields = [
        F.concat(F.lit('"' + f.name + '":'), positional_json(F.col(f.name), f.dataType)) for f in events.schema.fields
    ]
    value = F.concat(F.lit("{"), F.concat_ws(",", *fields), F.lit("}"))
    return events.select(F.col("client_id").alias("key"), value.alias("value"))
