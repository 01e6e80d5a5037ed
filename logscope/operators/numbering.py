"""Dense row numbers (0..n-1) in a given order, overall or within groups, without a single-task window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logscope.session import staged

# monotonically_increasing_id() is documented to hold the partition id in its upper 31
# bits and the record number within the partition in its lower 33 bits.
_RECORD_BITS = 33


def dense_index(df: DataFrame, order: list[Column], out: str = "idx", partitions: int | None = None) -> DataFrame:
    """Adds ``out`` = number of rows before this one in ``order`` (a total order).

    A global ``row_number()`` would pull the whole table through one task. Instead the
    rows are range-partitioned and sorted on ``order``, and stored with their partition and
    their position in it, which fixes both against recomputation and executor loss. The per-partition row counts (one row per partition)
    give each partition its starting offset; a row's number is that offset plus its
    position inside the partition. Only the offsets table, bounded by the partition
    count, is broadcast.
    """
    placed = _placed(df, order, partitions)
    sizes = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    numbered = placed.join(F.broadcast(offsets), "_part")
    return numbered.withColumn(out, (F.col("_offset") + F.col("_pos")).cast("bigint")).drop("_part", "_pos", "_offset")


def index_within(df: DataFrame, group: str, order: list[Column], out: str = "idx", partitions: int | None = None) -> DataFrame:
    """Adds ``out`` = number of rows of the same ``group`` before this one in ``order``.

    A group may hold most of the table: its rows are spread over ranges like all others, and each
    range learns how many rows of the group lie before it. Null is a group of its own.
    """
    placed = _placed(df, [F.col(group), *order], partitions)
    # at most one range of rows shares a row of this table; stored, its size is known before the join:
    # if the groups are few, it is broadcast and the numbered rows are not shuffled again
    parts = placed.groupBy("_part", group).agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select(
        F.col("_part").alias("_range"), F.col(group).alias("_group"),
        (F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first")).alias("_offset"),
    )
    numbered = placed.join(staged(offsets, "offsets"), (F.col("_part") == F.col("_range")) & F.col(group).eqNullSafe(F.col("_group")))
    number = (F.col("_offset") + F.col("_pos")).cast("bigint")
    return numbered.select(*df.columns, number.alias(out))


def _placed(df: DataFrame, order: list[Column], partitions: int | None) -> DataFrame:
    """``df`` stored in ranges of ``order``, with each row's range ``_part`` and its position ``_pos`` there."""
    n_parts = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    part = F.spark_partition_id()
    ranged = df.repartitionByRange(n_parts, *order).sortWithinPartitions(*order)
    position = F.monotonically_increasing_id() - F.shiftleft(part.cast("bigint"), _RECORD_BITS)
    return staged(ranged.withColumns({"_part": part, "_pos": position}), "numbered")
