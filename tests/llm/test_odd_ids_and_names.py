"""Rows delivered many times, large ids beside a null, and tables with any other columns."""

from __future__ import annotations

from pyspark.sql import functions as F

from logscope.llm import packing, repeated_passages, sharding


def test_one_row_delivered_many_times_is_spread(spark):
    rows = [(7, "the same text again")] * 600 + [(100 + k, f"text {k} of its own") for k in range(600)]
    found = sharding.shard_documents(spark.createDataFrame(rows, "doc_id long, text string"))
    sizes = [row.bytes for row in found.groupBy("shard").agg(F.sum("size").alias("bytes")).collect()]
    assert len(sizes) == 24 and max(sizes) < 1.5 * sum(sizes) / 24
    slots = found.groupBy("shard").agg(F.countDistinct("slot").alias("n"), F.count("*").alias("rows"), F.max("slot").alias("last"))
    assert slots.where("n != rows OR last != rows - 1").isEmpty()


def test_large_ids_survive_beside_a_null(spark):
    ids = [4611686018427387905, None, 3, None]
    found = packing.pack_documents(spark.createDataFrame([(k, "some words") for k in ids], "doc_id long, text string")).collect()
    assert sorted(str(row.doc_id) for row in found) == sorted(map(str, ids))
    assert found[0].asDict().keys() == {"doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"}


def test_other_columns_may_have_any_name(spark):
    passage = "a passage of more than twenty words that two documents have in common, " * 3
    rows = [(k, f"{k} begins. {passage}", 1, 2, 3, 4, 5) for k in range(2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, removed int, in_doc int, start int, end int, digest int")
    found = repeated_passages.remove_repeated_passages(docs)
    assert found.columns == docs.columns and found.where("removed = 1 AND in_doc = 2").count() == 2
