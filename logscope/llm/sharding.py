"""Shards of near-equal size, cut at sampled splitters.

Documents are ordered by a hash of their text, so equal texts are neighbours. Keys sampled in
proportion to their size give the boundaries of many small ranges, and a text that alone would
overfill a range is subdivided. The ranges, of exactly known size by then, go to the shards, the
largest first to the emptiest shard. No task ever handles more than a range.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from logscope.session import read_table, staged

SHARDS = 24
#: Bytes that a row takes beside its text.
ROW_BYTES = 8
#: Ranges per shard, and samples per range: together they bound what reaches the driver.
RANGES_PER_SHARD = 64
SAMPLES_PER_RANGE = 20
#: A text is overfull, and subdivided, beyond so many times the fair size of a range.
OVERFULL = 2


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """One row per row of ``docs``: its ``size``, its ``shard`` and its gapless ``slot`` there.

    Shards hold nearly the same number of bytes. Equal texts share a shard, unless together they
    are larger than one; then they are spread. A null text takes the bytes of the row alone and
    has the checksum of the empty text. Rows equal in text and id get different slots. Other
    columns are ignored.
    """
    text = docs["text"]
    rows = staged(
        docs.select(
            docs["doc_id"].cast("long").alias("doc_id"),
            (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_BYTES).cast("long").alias("size"),
            F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("key"),
            # tells rows apart that are equal in everything; stored, it stays the same
            F.monotonically_increasing_id().alias("row"),
        ),
        "document-sizes",
    )
    total = rows.agg(F.sum("size")).first()[0] or 0
    fair = max(1, total // (shards * RANGES_PER_SHARD))

    hot = rows.groupBy("key").agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
    hot = hot.where((F.col("bytes") > OVERFULL * fair) & (F.col("n") > 1))  # so few that they fit a broadcast
    hot = staged(hot.select(F.col("key").alias("hot"), F.ceil(F.col("bytes") / fair).alias("parts")), "hot-texts")
    ranged = rows.join(F.broadcast(hot), rows["key"] == hot["hot"], "left").select(
        *rows.columns,
        "hot",
        F.when(F.col("hot").isNull(), _range_of(F.col("key"), _splitters(rows, fair)))
        .otherwise(F.pmod(F.xxhash64("doc_id", "row"), F.col("parts")))
        .alias("range"),
    )

    ranges = ranged.groupBy("hot", "range").agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
    placed = _place([tuple(row) for row in ranges.collect()], shards, total)
    plan = rows.sparkSession.createDataFrame(placed, "to_hot long, to_range long, shard int, slots_before long")
    position = F.row_number().over(Window.partitionBy("hot", "range").orderBy("key", "doc_id"))
    return (
        ranged.withColumn("position", position)
        .join(F.broadcast(plan), F.col("hot").eqNullSafe(F.col("to_hot")) & (F.col("range") == F.col("to_range")))
        .select(
            "doc_id",
            "size",
            "text_crc32",
            F.lit("bytes").alias("law"),
            "shard",
            (F.col("slots_before") + F.col("position") - 1).alias("slot"),
            F.lit(None).cast("int").alias("grown_shard"),
        )
    )


def _splitters(rows: DataFrame, fair: int) -> list[int]:
    """Quantiles of the keys, drawn in proportion to size, that cut ``rows`` into fair ranges."""
    step = max(1, fair // SAMPLES_PER_RANGE)
    # a row of s bytes is drawn s // step times, and once more with a chance of the rest
    times = F.floor((F.col("size") + F.pmod(F.xxhash64("doc_id", "key"), F.lit(step))) / F.lit(step))
    drawn = rows.groupBy("key").agg(F.sum(times).alias("times")).where("times > 0").collect()
    splitters, seen = [], 0
    for key, times in sorted(map(tuple, drawn)):
        if (seen + times) // SAMPLES_PER_RANGE > seen // SAMPLES_PER_RANGE:
            splitters.append(key)
        seen += times
    return splitters


def _range_of(key: Column, splitters: list[int]) -> Column:
    """How many of the sorted splitters lie below the key, found in two steps."""
    width = max(1, int(len(splitters) ** 0.5))

    def below(some: Column) -> Column:
        return F.size(F.filter(some, lambda splitter: splitter < key))

    blocks = below(F.lit(splitters[::width]).cast("array<long>"))
    first = F.greatest(blocks - 1, F.lit(0)) * width
    return (first + below(F.slice(F.lit(splitters).cast("array<long>"), first + 1, width))).cast("long")


def _place(ranges: list[tuple], shards: int, total: int) -> list[tuple]:
    """The shard of each range and the slots taken there before it; parts of a text stay together if they can."""
    whole: dict[tuple, list[tuple]] = {}
    for hot, part, size, count in ranges:
        whole.setdefault((hot, part) if hot is None else (hot,), []).append((hot, part, size, count))
    units = []
    for parts in whole.values():
        fits = sum(part[2] for part in parts) * shards <= total
        units += [parts] if fits else [[part] for part in parts]
    units.sort(key=lambda parts: (-sum(part[2] for part in parts), str(parts[0][:2])))
    fill, slots, placed = [(0, shard) for shard in range(shards)], [0] * shards, []
    for parts in units:
        taken, shard = heapq.heappop(fill)
        for hot, part, size, count in parts:
            placed.append((hot, part, shard, slots[shard]))
            slots[shard] += count
            taken += size
        heapq.heappush(fill, (taken, shard))
    return placed


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of nearly the same number of bytes."""
    return shard_documents(read_table(spark, data_dir, "documents"))
