"""What happened to the hashed store over time: periods with wrong values, and changes per day.

Both questions follow each key through its writes. A key may receive most of all writes: those of
such a busy key are put in order by ranges over all tasks (:func:`logscope.operators.numbering.index_within`),
not by a window that would sort them in one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logscope.functions.hashing import text_digest
from logscope.operators.joins import HOT_SHARE, hot_keys, lookup_join, requested
from logscope.operators.numbering import index_within
from logscope.session import staged


def departures(writes: DataFrame, published: DataFrame, split_hot: bool = True) -> DataFrame:
    """Each write ``(write_id, key, written_at, writer)`` with ``status``: what it left under its key.

    ``verified`` is the published value, ``modified`` another one, and ``unexpected`` any value of a
    key that was never published. ``published`` is the store ``(key, value_hash)`` of that time.
    ``split_hot`` is for writes that hold busy keys beside a large ``published`` (see :func:`logscope.operators.joins.lookup_join`).
    """
    hashed = writes.select(
        "write_id", F.col("wr_key").alias("key"), text_digest(F.col("wr_value")).alias("written_hash"), "written_at", "writer"
    )
    judged = lookup_join(hashed, requested(published.select("key", "value_hash"), "key", hashed, "key"), "key", "key", split_hot)
    status = (
        F.when(F.col("value_hash").isNull(), F.lit("unexpected"))
        .when(F.col("value_hash") == F.col("written_hash"), F.lit("verified"))
        .otherwise(F.lit("modified"))
    )
    return judged.select("write_id", "key", "written_at", "writer", status.alias("status"))


def wrong_periods(writes: DataFrame, published: DataFrame) -> DataFrame:
    """The periods in which each key held anything but its published value, and whose write began them.

    One row per longest unbroken run of a key's writes that leave it wrong, in order of
    ``written_at`` and ``write_id``; ``wrong_until`` is null while the key is still wrong. A write
    delivered several times counts once.
    """
    # a key with fewer writes than an average task is followed by one task; the few others are spread
    share = min(HOT_SHARE, 1 / int(writes.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    busy = F.broadcast(staged(hot_keys(writes, "wr_key", share).withColumnRenamed("wr_key", "_busy_key"), "busy-keys"))
    marked = writes.join(busy, F.col("wr_key") == F.col("_busy_key"), "left")
    spread = F.col("wr_key").isNull() | F.col("_busy_key").isNotNull()
    usual = departures(marked.where(~spread), published, split_hot=False)
    # few enough keys to be broadcast: their writes are judged where they are read
    few_published = published.join(busy, F.col("key") == F.col("_busy_key"), "left_semi")
    frequent = departures(marked.where(spread), few_published, split_hot=False)
    return _periods_by_key(usual).unionByName(_periods_over_ranges(frequent))


def _periods_by_key(judged: DataFrame) -> DataFrame:
    """:func:`wrong_periods` of the :func:`departures` of keys with few writes each: all steps share one sort."""
    by_key = Window.partitionBy("key")
    # copies of a write are neighbours and share their number
    in_order = by_key.orderBy("written_at", "write_id", "writer", "status")
    wrong = F.col("status") != "verified"
    numbered = judged.select("*", wrong.alias("wrong"), F.dense_rank().over(in_order).alias("nth"), F.lag(wrong).over(in_order).alias("was_wrong"))
    turns = numbered.withColumn("last", F.max("nth").over(by_key)).where(~F.col("wrong").eqNullSafe(F.col("was_wrong")))
    runs = turns.withColumns({"wrong_until": F.lead("written_at").over(in_order), "next": F.lead("nth").over(in_order)})
    return runs.where("wrong").select(
        "key",
        F.col("write_id").alias("first_write_id"),
        F.col("written_at").alias("wrong_since"),
        "wrong_until",
        (F.coalesce("next", F.col("last") + 1) - F.col("nth")).cast("bigint").alias("n_writes"),
        F.col("writer").alias("first_writer"),
    )


def _periods_over_ranges(judged: DataFrame) -> DataFrame:
    """:func:`wrong_periods` of the :func:`departures` of keys that may have most writes."""
    judged = judged.distinct().withColumn("wrong", F.col("status") != "verified")
    numbered = index_within(judged, "key", [F.col("written_at"), F.col("write_id")], "nth")
    # within a run, the number among all writes and the number among wrong ones keep their distance
    wrong = index_within(numbered.where("wrong"), "key", [F.col("nth")], "nth_wrong")
    runs = wrong.groupBy("key", (F.col("nth") - F.col("nth_wrong")).alias("run")).agg(
        F.min(F.struct("nth", "write_id", "written_at", "writer")).alias("first"),
        F.count(F.lit(1)).alias("n_writes"),
        (F.max("nth") + 1).alias("next"),
    )
    repairs = numbered.where("NOT wrong").select(F.col("key").alias("_key"), F.col("nth").alias("_nth"), F.col("written_at").alias("wrong_until"))
    return runs.join(repairs, (F.col("key") == F.col("_key")) & (F.col("next") == F.col("_nth")), "left").select(
        "key",
        F.col("first.write_id").alias("first_write_id"),
        F.col("first.written_at").alias("wrong_since"),
        "wrong_until",
        "n_writes",
        F.col("first.writer").alias("first_writer"),
    )


def daily_changes(writes: DataFrame, published: DataFrame) -> DataFrame:
    """What each UTC day changed in the store: ``(change_date, key, old_hash, new_hash)``.

    The last write of a day decides. A key that ends the day with the value it began it with has no
    row. Putting in every day's ``new_hash`` in turn leads from ``published`` to the current store.
    """
    # one row per key and day at most, so a key written all the time weighs no more than any other
    last = F.max_by(text_digest(F.col("wr_value")), F.struct("written_at", "write_id"))
    by_day = writes.groupBy(F.to_date(F.to_utc_timestamp("written_at", F.current_timezone())).alias("change_date"), F.col("wr_key").alias("key")).agg(last.alias("new_hash"))
    before = published.join(by_day.select("key").distinct(), "key", "left_semi").select(
        F.lit(None).cast("date").alias("change_date"), "key", F.col("value_hash").alias("new_hash")
    )
    states = by_day.unionByName(before)
    earlier = F.lag("new_hash").over(Window.partitionBy("key").orderBy("change_date"))
    return states.withColumn("old_hash", earlier).where(
        F.col("change_date").isNotNull() & ~F.col("old_hash").eqNullSafe(F.col("new_hash"))
    ).select("change_date", "key", "old_hash", "new_hash")
