"""Lookup joins that stay balanced when a few keys carry a large share of the requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logscope.session import staged

# A key is hot when it carries at least this share of the non-null lookups, rounded down to
# whole rows. Fewer than 2 / HOT_SHARE keys can be hot, which bounds what is broadcast.
HOT_SHARE = 0.001


def hot_keys(df: DataFrame, key: str, share: float = HOT_SHARE) -> DataFrame:
    """Keys holding at least ``share`` of the non-null rows of ``df`` (fewer than ``2/share`` rows).

    The per-key count is a partial aggregate, so even a key with a third of the rows adds
    one row per task to the shuffle.
    """
    total = df.where(F.col(key).isNotNull()).count()
    threshold = max(1, int(total * share))
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return counts.where(F.col("_n") >= threshold).select(key)


def requested(table: DataFrame, key: str, requests: DataFrame, req_key: str) -> DataFrame:
    """The rows of ``table`` that some request asks for; few requested keys are broadcast, so the table is only scanned."""
    asked = requests.select(F.col(req_key).alias("_asked_key")).distinct()
    return table.join(asked, F.col(key) == F.col("_asked_key"), "left_semi")


def lookup_join(requests: DataFrame, table: DataFrame, req_key: str, key: str, split_hot: bool = True) -> DataFrame:
    """``requests`` left-joined to ``table`` (unique on ``key``), every request kept once.

    Requests for hot keys are answered from a broadcast of the table rows for those keys
    only (bounded by the number of hot keys); all other requests use a shuffle join, in
    which no key holds more than ``HOT_SHARE`` of the rows. Null request keys match nothing.
    ``table`` is stored on the way: narrow a large one with :func:`requested` first.
    """
    renamed = table.withColumnRenamed(key, "_lookup_key") if key != "_lookup_key" else table
    cond = F.col(req_key) == F.col("_lookup_key")
    # stored, the answers are computed once for both branches, and their own joins hold no memory in the join below
    renamed = staged(renamed, "lookup-answers")
    if not split_hot:
        return requests.join(renamed, cond, "left").drop("_lookup_key")
    hot = F.broadcast(hot_keys(requests, req_key).withColumnRenamed(req_key, "_hot_key"))
    hot_cond = F.col(req_key) == F.col("_hot_key")
    hot_requests = requests.join(hot, hot_cond, "left_semi")
    cold_requests = requests.join(hot, hot_cond, "left_anti")
    hot_rows = renamed.join(hot, F.col("_lookup_key") == F.col("_hot_key"), "left_semi")
    answered_hot = hot_requests.join(F.broadcast(hot_rows), cond, "left")
    answered_cold = cold_requests.join(renamed, cond, "left")
    return answered_hot.unionByName(answered_cold).drop("_lookup_key")
