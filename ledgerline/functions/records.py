"""Change records and nested sections.

A change record is ``struct<operation, newValue, oldValue>``. The event job emits
a full snapshot on every run, so every record is an ``INSERT`` whose old value
is a typed null; change detection between snapshots produces ``UPDATE`` and
``DELETE`` records with the same shape.

A section mapping describes a nested struct declaratively: a string names a
source column, a dict names the fields of a struct (output name to mapping).
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import Union

from pyspark.sql import Column
from pyspark.sql import functions as F

Mapping_ = Union[str, Column, Mapping[str, "Mapping_"]]

INSERT = "INSERT"
UPDATE = "UPDATE"
DELETE = "DELETE"


def typed_null(value: Column) -> Column:
    """A null of ``value``'s type; folds to a typed null literal."""
    return F.when(F.lit(False), value)


def change_record(
    new_value: Column,
    operation: str | Column = INSERT,
    old_value: Column | None = None,
) -> Column:
    """Wrap a column in a change record.

    The record itself is never null, even when the value is. Without an
    ``old_value`` the old value is a null of the new value's type, so the
    record has a usable schema for consumers.
    """
    op = operation if isinstance(operation, Column) else F.lit(operation)
    old = typed_null(new_value) if old_value is None else old_value
    return F.struct(op.alias("operation"), new_value.alias("newValue"), old.alias("oldValue"))


def nest(mapping: Mapping_) -> Column:
    """Build a (possibly nested) column from a section mapping."""
    if isinstance(mapping, Column):
        return mapping
    if isinstance(mapping, str):
        return F.col(mapping)
    return F.struct(*[nest(inner).alias(name) for name, inner in mapping.items()])


def section_records(sections: Mapping[str, Mapping_]) -> list[Column]:
    """One ``INSERT`` change record per named section."""
    return [change_record(nest(mapping)).alias(name) for name, mapping in sections.items()]


def new_value(record: str) -> Column:
    """The new value of a record column, null when the record is null."""
    return F.col(record).getField("newValue")
