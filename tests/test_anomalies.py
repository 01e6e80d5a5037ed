"""Unusual hours among made-up hourly counts with quiet nights and weekends."""

from __future__ import annotations

import datetime as dt
import random

from logscope.operators import anomalies as A
from logscope.plans import logs

START = dt.datetime(2024, 1, 1)


def counts(weeks: int = 14) -> dict[dt.datetime, int]:
    rng = random.Random(3)
    hours = [START + dt.timedelta(hours=k) for k in range(weeks * 168)]
    level = {hour: (5 if hour.weekday() > 4 else 40) * (1 if hour.hour < 6 else 3) for hour in hours}
    return {hour: max(1, round(rng.gauss(mean, mean**0.5))) for hour, mean in level.items()}


def found(spark, hits: dict[dt.datetime, int]) -> dict[dt.datetime, str]:
    rows = [(hour.date(), hour.hour, n) for hour, n in hits.items() if n]
    hours = A.every_hour(spark.createDataFrame(rows, "log_date date, hour int, hits long"))
    assert hours.count() == (max(hits) - min(hits)) / dt.timedelta(hours=1) + 1
    return {row.log_hour: row.kind for row in A.traffic_anomalies(hours).collect()}


def test_planted_anomalies_are_found_and_nothing_else(spark):
    hits = counts()
    burst, drop = START + dt.timedelta(weeks=9, hours=12), START + dt.timedelta(weeks=10, hours=36)
    night = [START + dt.timedelta(weeks=11, days=5, hours=hour) for hour in range(5)]
    noon = START + dt.timedelta(weeks=12, hours=12)
    hits |= {burst: 400, drop: 10, noon: 0} | dict.fromkeys(night, 0)
    assert found(spark, hits) == {burst: "burst", drop: "drop", noon: "outage"} | dict.fromkeys(night, "outage")


def test_an_anomaly_does_not_hide_the_next(spark):
    hits = counts()
    bursts = [START + dt.timedelta(weeks=week, hours=12) for week in (8, 9, 10)]
    assert found(spark, hits | dict.fromkeys(bursts, 500)) == dict.fromkeys(bursts, "burst")


def test_short_history_and_no_lines(spark, small_dir):
    assert found(spark, dict(list(counts().items())[: 4 * 168 - 1]) | {START: 900}) == {}
    empty = A.every_hour(spark.createDataFrame([], "log_date date, hour int, hits long"))
    assert A.traffic_anomalies(empty).count() == 0
    assert logs.traffic_anomaly_detection(spark, small_dir).columns == ["log_hour", "kind", "hits", "expected", "spread", "score"]
