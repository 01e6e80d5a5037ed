"""The corpus pipeline, stage by stage."""

from __future__ import annotations

from corpus_pipeline import STAGES


def test_stages_hand_on_documents(spark, small_dir):
    docs = first = spark.read.parquet(f"{small_dir}/documents.parquet")
    count = docs.count()
    for name, stage in STAGES[:-1]:
        docs = stage(spark, docs, small_dir).cache()
        assert docs.dtypes == first.dtypes, name
        assert 0 < docs.count() <= count, name
        assert docs.where("n_chars != length(text)").isEmpty(), name
        count = docs.count()
    packed = STAGES[-1][1](spark, docs, small_dir)
    assert packed.select("doc_id").distinct().count() == count
