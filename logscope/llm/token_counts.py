"""Token totals for every context length, from one exact histogram of document lengths.

After one pass of encoding, the corpus is a histogram with a row per distinct length. Sums over its
lower and upper part answer what any context limit costs, without touching the texts again.
"""

from __future__ import annotations

from collections import Counter
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from logscope.llm.texts import id_and_text, map_slices
from logscope.llm.tokens import encoder
from logscope.session import read_table, staged

#: Lengths that are summed together before the running sums; bounds the rows of one task.
BLOCK = 4096


def length_histogram(docs: DataFrame, vocabulary_dir: str | None = None) -> DataFrame:
    """``n_tokens`` and ``documents``: how many documents encode to each length.

    A null or empty text has length 0. Repeated rows count as often as they occur, and other
    columns are ignored. No documents give no rows.
    """
    counted = map_slices(id_and_text(docs).select("text"), partial(_count_lengths, vocabulary_dir), "n_tokens long, documents long")
    return counted.groupBy("n_tokens").agg(F.sum("documents").alias("documents"))


def _count_lengths(vocabulary_dir: str | None, rows: dict) -> dict:
    encode = encoder(vocabulary_dir).encode_ordinary
    lengths = Counter(len(encode(text)) for text in rows["text"])
    return {"n_tokens": list(lengths), "documents": list(lengths.values())}


def context_totals(histogram: DataFrame) -> DataFrame:
    """The histogram with what a context limit of each length means for the corpus.

    - ``documents_longer``: documents that the limit truncates;
    - ``tokens_whole``: tokens of the documents that fit;
    - ``tokens_truncated``: tokens left if longer documents are cut to the limit;
    - ``share_fitting``: share of the documents that fit, so that the p-quantile of the lengths is
      the least ``n_tokens`` with a share of p or more.

    For a limit between two rows, take the row below: ``tokens_whole`` + limit * ``documents_longer``.
    """
    rows = histogram.withColumn("block", F.floor(F.col("n_tokens") / BLOCK)).withColumn("tokens", F.col("n_tokens") * F.col("documents"))
    # one row per 4,096 lengths: few, however many documents there are
    blocks = rows.groupBy("block").agg(F.sum("documents").alias("n"), F.sum("tokens").alias("t"))
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    blocks = blocks.select(
        "block",
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("documents_before"),
        F.coalesce(F.sum("t").over(before), F.lit(0)).alias("tokens_before"),
        F.sum("n").over(everything).alias("all_documents"),
    )
    upto = Window.partitionBy("block").orderBy("n_tokens").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    fitting = F.col("documents_before") + F.sum("documents").over(upto)
    longer = F.col("all_documents") - fitting
    whole = F.col("tokens_before") + F.sum("tokens").over(upto)
    return rows.join(blocks, "block").select(
        "n_tokens",
        "documents",
        longer.alias("documents_longer"),
        whole.alias("tokens_whole"),
        (whole + F.col("n_tokens") * longer).alias("tokens_truncated"),
        (fitting / F.col("all_documents")).alias("share_fitting"),
    )


def corpus_token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token totals of all documents for every context limit that changes them."""
    return context_totals(staged(length_histogram(read_table(spark, data_dir, "documents")), "length-histogram"))
