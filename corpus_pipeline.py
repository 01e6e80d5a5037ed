"""Prepares a text corpus for training: each stage works on all that the one before it kept.

    python -c "import corpus_pipeline as p; p.run(spark, '/data/tables').write.parquet('/data/packed')"
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logscope.llm.decontamination import drop_quoting_documents
from logscope.llm.line_templates import drop_recurring_lines
from logscope.llm.packing import pack_documents
from logscope.llm.quality import keep_good_documents
from logscope.llm.similarity_join import keep_one_of_each_class
from logscope.session import read_table, staged


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leaves out documents that the quality rules reject."""
    return keep_good_documents(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Takes lines out of the texts whose template recurs across documents; ``n_chars`` follows the text."""
    shorter = drop_recurring_lines(docs)
    return shorter.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return keep_one_of_each_class(docs)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leaves out documents that quote the benchmark."""
    return drop_quoting_documents(docs, read_table(spark, data_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Places the documents' tokens in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality", quality),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table of documents; each one's result is stored in the shared folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
