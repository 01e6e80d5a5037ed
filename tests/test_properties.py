"""Properties of the jobs on the sf0.01 tables, and the shape of their plans."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from logscope.operators import logs as L
from logscope.operators import traffic as T
from logscope.plans import integrity, logs, text
from logscope.session import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_accepted_and_rejected_lines_cover_the_log_once(spark, sf_dir):
    lines = read_table(spark, sf_dir, "access_lines")
    accepted = L.parse_access_log(lines).select("line_id")
    rejected = L.rejected_lines(lines).select("line_id")
    both = accepted.unionByName(rejected)
    assert both.count() == lines.count() == both.distinct().count()


def test_per_client_totals_add_up_to_all_sizes(spark, sf_dir):
    fields = L.split_log_fields(read_table(spark, sf_dir, "access_lines"))
    per_client = T.bytes_per_client(fields).agg(F.sum("total_bytes")).collect()[0][0]
    overall = fields.where(F.col("ip").isNotNull()).agg(F.sum("response_size")).collect()[0][0]
    assert per_client == overall


def test_results_do_not_depend_on_partition_count(spark, sf_dir):
    def run():
        return sorted(tuple(r) for r in logs.daily_traffic_summary(spark, sf_dir).collect()), \
            sorted(tuple(r) for r in integrity.merkle_root(spark, sf_dir).collect())

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = run()
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        many = run()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few == many


def test_per_day_top_k_limits_before_the_exchange(spark, sf_dir):
    plan = physical_plan(logs.top_paths_per_day(spark, sf_dir))
    assert plan.count("WindowGroupLimit") >= 2
