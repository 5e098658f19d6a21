"""Order-insensitive comparison of query results."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import pandas as pd


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 6)
    if isinstance(value, dict):
        return tuple((k, _norm(v)) for k, v in value.items())
    if isinstance(value, pd.Timestamp):
        if value is pd.NaT:
            return None
        value = value.to_pydatetime()
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if hasattr(value, "tolist"):
        value = value.tolist()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    try:
        if pd.isna(value):
            return None
    except (TypeError, ValueError):
        pass
    return value


def rows_of(table) -> Counter:
    """Rows of an Arrow table (or pandas frame) as a multiset of normalised tuples."""
    if isinstance(table, pd.DataFrame):
        return Counter(tuple(_norm(v) for v in row) for row in table.itertuples(index=False, name=None))
    columns = [table.column(i).to_pylist() for i in range(table.num_columns)]
    return Counter(tuple(_norm(v) for v in row) for row in zip(*columns))


def column_names(table) -> list[str]:
    return list(table.columns) if isinstance(table, pd.DataFrame) else list(table.column_names)


def assert_same_rows(actual, expected) -> None:
    assert column_names(actual) == column_names(expected)
    got, want = rows_of(actual), rows_of(expected)
    missing, extra = want - got, got - want
    assert not missing and not extra, f"missing {list(missing.items())[:3]} extra {list(extra.items())[:3]}"
