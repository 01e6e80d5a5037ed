"""Hours in which traffic departs from what the site's own history leads one to expect.

Traffic follows the week: nights and weekends are quiet, and that is no anomaly. So an hour is
compared with the same hour of the week in the weeks before it. The median and the median deviation
stand for them, since earlier bursts and outages hardly move those.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Earlier weeks that an hour is compared with, and how many of them there must be.
WEEKS, LEAST_WEEKS = 8, 4
#: Spreads from the expected number of lines that make an anomaly.
SCORE = 6.0
#: Lines expected over a silence that make it an outage: by chance, none of so many come once in 160,000 times.
MISSED = 12.0


def every_hour(hits: DataFrame) -> DataFrame:
    """``(log_hour, hits)`` for each hour from the first to the last one, 0 where nothing was logged.

    ``hits`` has ``log_date``, ``hour`` and ``hits``. Only the calendar grows here, by 8,760 rows a year.
    """
    counted = hits.select((F.col("log_date").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.col("hour"))).alias("log_hour"), "hits")
    span = counted.agg(F.min("log_hour").alias("first"), F.max("log_hour").alias("last")).where("first IS NOT NULL")
    hours = span.select(F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 HOUR"))).alias("log_hour"))
    return hours.join(counted, "log_hour", "left").select("log_hour", F.coalesce("hits", F.lit(0)).alias("hits"))


def traffic_anomalies(hours: DataFrame) -> DataFrame:
    """The hours of ``(log_hour, hits)`` with unusual traffic, and how unusual.

    ``expected`` is the median of the same hour in the last eight weeks, ``spread`` their scaled
    median deviation, but at least what chance alone gives. ``kind`` is ``burst`` or ``drop`` where ``hits``
    lies six spreads off (``score``), and ``outage`` for each hour of a silence in which at least twelve
    lines were due. The first four weeks have no history to depart from.
    """
    same_hour = Window.partitionBy(F.dayofweek("log_hour"), F.hour("log_hour")).orderBy("log_hour").rowsBetween(-WEEKS, -1)
    known = hours.withColumn("earlier", F.collect_list("hits").over(same_hour))
    expected = _median(F.col("earlier"))
    known = known.withColumn("expected", F.when(F.size("earlier") >= LEAST_WEEKS, expected))
    deviation = _median(F.transform("earlier", lambda n: F.abs(n - F.col("expected"))))
    # counts vary by the root of their mean even where every week is alike
    judged = known.withColumn("spread", F.greatest(1.4826 * deviation, F.sqrt(F.col("expected") + 1)))
    judged = judged.withColumn("score", (F.col("hits") - F.col("expected")) / F.col("spread"))

    # an hour alone may be silent by chance, a whole run of them is not; the calendar is small
    calendar = Window.partitionBy(F.lit(0)).orderBy("log_hour")
    judged = judged.withColumn("silence", F.when(F.col("hits") == 0, F.count_if(F.col("hits") > 0).over(calendar)))
    missed = F.sum("expected").over(Window.partitionBy("silence"))
    kind = (
        F.when((F.col("hits") == 0) & (missed >= MISSED), "outage")
        .when(F.col("score") >= SCORE, "burst")
        .when(F.col("score") <= -SCORE, "drop")
    )
    return judged.withColumn("kind", kind).where("kind IS NOT NULL").select("log_hour", "kind", "hits", "expected", "spread", "score")


def _median(values: Column) -> Column:
    ordered, size = F.sort_array(values), F.size(values)
    middle = F.get(ordered, F.floor(size / 2).cast("int")), F.get(ordered, F.floor((size - 1) / 2).cast("int"))
    return (middle[0] + middle[1]) / 2.0
