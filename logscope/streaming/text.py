"""Streaming character n-gram counts over text lines as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logscope.operators.ngrams import ngram_column
from logscope.session import new_output_dir
from logscope.streaming.common import latest_rows, table_stream
from logscope.streaming.logs import running_counts


def ngram_count_stream(lines: DataFrame, result_path: str, checkpoint: str, n: int = 3) -> None:
    """Running gram counts (each token's last gram omitted), kept in the state store."""
    grams = lines.select(F.explode(ngram_column("line", n, drop_last=True)).alias("ngram"))
    running_counts(grams, ["ngram"], [F.count(F.lit(1)).alias("freq")], result_path, checkpoint)


def stream_ngram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_output_dir(spark, "stream-ngrams")
    ngram_count_stream(table_stream(spark, data_dir, "text_lines"), f"{root}/result", f"{root}/checkpoint")
    return latest_rows(spark, f"{root}/result", ["ngram"], "ngram string, freq bigint")



