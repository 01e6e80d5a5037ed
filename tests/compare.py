"""Order-insensitive comparison of Spark results with expected rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "asDict"):
        return _norm(value.asDict())
    return value


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same_rows(spark_df, expected_rows, expected_columns=None):
    """Spark rows equal the expected rows as a multiset (and column names, if given)."""
    if expected_columns is not None:
        assert list(spark_df.columns) == list(expected_columns)
    got = normalized(spark_df.collect())
    want = normalized(expected_rows)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} expected rows missing, {sum(extra.values())} unexpected; "
        f"e.g. missing {list(missing)[:3]}, unexpected {list(extra)[:3]}"
    )
