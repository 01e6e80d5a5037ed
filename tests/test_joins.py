"""Lookup joins stay exact when one key carries a third of the requests."""

from __future__ import annotations

from pyspark.sql import functions as F

from logscope.operators.joins import hot_keys, lookup_join


def skewed_requests(spark, n=3000):
    # A third of the requests ask for one key; the rest are spread, some absent, some null.
    rows = [(i, "hot" if i % 3 == 0 else (None if i % 97 == 0 else f"k{i % 400}")) for i in range(n)]
    return spark.createDataFrame(rows, "request_id bigint, req_key string")


def test_hot_keys_are_bounded_and_found(spark):
    hot = [r.req_key for r in hot_keys(skewed_requests(spark), "req_key", share=0.01).collect()]
    assert hot == ["hot"]


def test_lookup_join_answers_every_request_once(spark):
    requests = skewed_requests(spark)
    table = spark.createDataFrame([("hot", "H")] + [(f"k{i}", f"v{i}") for i in range(0, 400, 2)],
                                  "key string, value string")
    joined = lookup_join(requests, table, "req_key", "key")
    got = {r.request_id: r.value for r in joined.collect()}
    want = {r.request_id: r.value for r in requests.join(table, F.col("req_key") == F.col("key"), "left").collect()}
    assert joined.count() == requests.count() == len(got)
    assert got == want
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
