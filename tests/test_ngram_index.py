"""The index of grams per file against the lines themselves."""

from __future__ import annotations

from pyspark.sql import functions as F

from logscope.operators import ngrams
from logscope.plans import text


def test_index_of_a_few_lines(spark):
    lines = [("a", 1, "xx abcd"), ("a", 3, "abc"), ("a", 2, "abcabc"), ("b", 7, "bcd 😀😀😀"), ("c", 1, " "), ("c", 2, None)]
    found = ngrams.ngram_index(spark.createDataFrame(lines, "f string, n int, line string"), "f", "n").collect()
    assert {tuple(row) for row in found} == {
        ("abc", "a", 4, 1), ("bcd", "a", 1, 1), ("bca", "a", 1, 2), ("cab", "a", 1, 2), ("bcd", "b", 1, 7), ("😀😀😀", "b", 1, 7),
    }


def test_written_index_adds_up_to_all_grams(spark, small_dir):
    index = text.ngram_index_job(spark, small_dir)
    assert index.columns == ["ngram", "file_path", "freq", "first_line"]
    summed = index.groupBy("ngram").agg(F.sum("freq").alias("freq"))
    assert summed.exceptAll(text.char_ngram_counts_full(spark, small_dir)).isEmpty()
    assert summed.count() == text.char_ngram_counts_full(spark, small_dir).count()
