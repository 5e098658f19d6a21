"""Events as messages of limited size: a large event is sent in parts, and put together again.

Each part is the event with a run of its elements, and the fields ``part``
(from 0) and ``parts``. Elements fill the parts in order: a part ends where the
next element would exceed the limit. An element larger than the limit has a
part of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from ledgerline.event_schema import EVENT_SCHEMA
from ledgerline.operators.documents import element_columns
from ledgerline.operators.messages import JSON_OPTIONS, keyed_json_messages
from ledgerline.operators.profiling import MESSAGE_LIMIT_BYTES

PART_SCHEMA = StructType([*EVENT_SCHEMA, StructField("part", IntegerType()), StructField("parts", IntegerType())])


def _json_bytes(value: Column) -> Column:
    return F.octet_length(F.to_json(value, JSON_OPTIONS)).cast("long")


def part_starts(sizes: Column, shell: Column, limit: int) -> Column:
    """Where each part begins: the places (from 0) of its first elements.

    ``sizes`` are the elements' bytes and ``shell`` those of a message without any.
    """
    begin = F.struct(F.lit(0).alias("at"), F.lit(limit).cast("long").alias("used"), F.array().cast("array<int>").alias("starts"))

    def add(state: Column, size: Column) -> Column:
        with_comma = state["used"] + size + 1
        fits = with_comma <= limit
        return F.struct(
            (state["at"] + 1).alias("at"),
            F.when(fits, with_comma).otherwise(shell + size).alias("used"),
            F.when(fits, state["starts"]).otherwise(F.array_append(state["starts"], state["at"])).alias("starts"),
        )

    return F.aggregate(sizes, begin, add, lambda state: state["starts"])


def split_event_messages(events: DataFrame, limit: int = MESSAGE_LIMIT_BYTES) -> DataFrame:
    """Keyed messages (``key``, ``value``) of at most ``limit`` UTF-8 bytes, one or more for each event.

    Only a message with a single element can be larger. An event is cut
    before it is encoded, so no row holds it as a string, and each row
    carries its own elements only.
    """
    data = F.col("clientData")
    empty = F.struct("eventInfo", "client_id", F.slice(data, 1, 0).alias("clientData"), F.lit(0).alias("part"), F.lit(0).alias("parts"))
    # There are at most as many parts as elements, which bounds the digits of both numbers.
    shell = _json_bytes(empty) + 2 * (F.length(F.size(data).cast("string")) - 1)
    measured = events.withColumn("_starts", part_starts(F.transform(data, _json_bytes), shell, limit))
    starts = F.col("_starts")

    def cut(start: Column, part: Column) -> Column:
        end = F.coalesce(F.get(starts, part + 1), F.size(data))
        return F.struct(F.slice(data, start + 1, end - start).alias("clientData"), part.alias("part"))

    parts = measured.select("eventInfo", "client_id", F.size(starts).alias("parts"), F.explode(F.transform(starts, cut)).alias("_p"))
    return keyed_json_messages(parts.select("eventInfo", "client_id", "_p.clientData", "_p.part", "parts"))


def join_event_parts(messages: DataFrame) -> DataFrame:
    """Whole events from the messages of :func:`split_event_messages`, in any order.

    Returns the event's fields and ``messages``, an array with ``part``,
    ``elements`` and ``bytes`` of each of its messages in order. A message
    delivered twice counts once. Events with parts still missing are left out.
    """
    parsed = F.from_json("value", PART_SCHEMA, JSON_OPTIONS).alias("event")
    read = messages.select(parsed, F.octet_length("value").alias("bytes")).select("event.*", "bytes")
    once = read.groupBy("eventInfo.eventID", "part").agg(
        *[F.first(c).alias(c) for c in ("eventInfo", "client_id", "parts", "bytes", "clientData")]
    )
    in_order = F.sort_array(F.collect_list(F.struct("part", "bytes", "clientData")))
    whole = once.groupBy("eventID").agg(
        *[F.first(c).alias(c) for c in ("eventInfo", "client_id", "parts")], in_order.alias("_parts")
    )
    return whole.where(F.size("_parts") == F.col("parts")).select(
        "eventInfo",
        "client_id",
        F.flatten("_parts.clientData").alias("clientData"),
        F.transform(
            "_parts",
            lambda p: F.struct(p["part"].alias("part"), F.size(p["clientData"]).alias("elements"), p["bytes"].cast("long").alias("bytes")),
        ).alias("messages"),
    )


def show_parts(events: DataFrame) -> DataFrame:
    """One row per element of events put together: its place in the event, its sections, and the message that carried it."""
    carried = events.select(
        "eventInfo", "client_id", "clientData",
        F.flatten(F.transform("messages", lambda m: F.array_repeat(m, m["elements"]))).alias("_carriers"),
        F.size("messages").alias("parts"),
    )
    rows = carried.select(
        "client_id", "eventInfo", "parts", F.posexplode(F.arrays_zip("clientData", "_carriers")).alias("pos", "_row")
    )
    return rows.select(
        "client_id",
        "pos",
        *element_columns(F.col("_row.clientData")),
        "eventInfo.eventID",
        F.col("_row._carriers.part").alias("part"),
        "parts",
        F.col("_row._carriers.bytes").alias("message_bytes"),
    )
