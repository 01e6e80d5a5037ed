"""Top-k, globally and per group, with a total order so results are deterministic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: list[Column], rank_col: str | None = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` (which must be a total order), ranked 1..k.

    ``orderBy().limit()`` plans as ``TakeOrderedAndProject``: every task keeps only its
    own best ``k`` rows, so at most ``k`` rows per task reach the final step. The rank is
    numbered over those ``k`` rows only.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    best = df.orderBy(*order).limit(k)
    if rank_col is None:
        return best
    ranked = best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select(rank_col, *[c for c in df.columns])


def top_k_per_group(df: DataFrame, groups: list[str], k: int, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group, ranked 1..k within the group.

    A filter on ``row_number() <= k`` lets Spark insert a partial group limit before the
    exchange, so each task ships at most ``k`` rows per group.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= k)
