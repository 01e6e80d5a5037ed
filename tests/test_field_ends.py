"""Numbers before a carriage return, very long tokens, and jobs over empty logs."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from logscope.operators.logs import split_log_fields
from logscope.operators.ngrams import char_ngram_counts
from logscope.operators.traffic import client_status_profile
from logscope.plans import common, logs

LINE = '1.2.3.4 - - [01/Feb/2021:10:00:00 +0100] "GET /a HTTP/1.1" {} {}'


def test_a_carriage_return_is_no_part_of_a_number(spark):
    lines = [(1, LINE.format(200, "512\r")), (2, LINE.format("404\r", 7)), (3, LINE.format(200, "+5"))]
    fields = split_log_fields(spark.createDataFrame(lines, "line_id long, line string"))
    sizes = {row["line_id"]: row["response_size"] for row in fields.collect()}
    assert sizes == {1: None, 2: 7, 3: 5}
    profile = client_status_profile(fields).first()
    assert (profile["s2xx"], profile["s4xx"], profile["other"]) == (2, 0, 1)


def test_grams_of_a_very_long_token(spark):
    text = "abc😀" * 40_000
    began = time.time()
    counts = {row["ngram"]: row["freq"] for row in char_ngram_counts(spark.createDataFrame([(text,)], "line string")).collect()}
    assert counts == {"abc": 40_000, "bc😀": 39_999, "c😀a": 39_999, "😀ab": 39_999}
    assert time.time() - began < 30


def test_lines_are_not_shuffled_before_parsing(spark, sf_dir):
    plan = common.access_lines(spark, sf_dir).select(F.length("line"))._jdf.queryExecution().toString()
    assert "Exchange" not in plan


def test_partitioned_write_of_an_empty_log(spark, tmp_path):
    spark.createDataFrame([], "line_id long, source string, line string").write.parquet(f"{tmp_path}/access_lines.parquet")
    assert logs.partitioned_log_write(spark, str(tmp_path)).count() == 0
