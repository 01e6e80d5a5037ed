"""Shared steps of the jobs: table access, and writing a result while returning it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logscope.functions.logfields import positional_hour
from logscope.operators.logs import split_log_fields
from logscope.session import new_output_dir, read_table, staged
from logscope.sources.text import write_totals


def log_fields(spark: SparkSession, data_dir: str, with_hour: bool = False) -> DataFrame:
    """Positional fields of every ``access_lines`` row."""
    lines = read_table(spark, data_dir, "access_lines")
    if with_hour:
        lines = lines.withColumn("hour", positional_hour(F.col("line")))
        return split_log_fields(lines, keep=("line_id", "hour"))
    return split_log_fields(lines)


def access_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw log lines."""
    return read_table(spark, data_dir, "access_lines")


def materialize(df: DataFrame) -> DataFrame:
    """Stores a result in the shared work folder, so writing it and returning it do not
    compute it twice, and an executor loss does not lose it."""
    return staged(df, "result")


def write_and_return_totals(result: DataFrame, key: str, value: str, label: str, out: str | None = None,
                            order_by: list | None = None) -> DataFrame:
    """Writes ``key<TAB>value`` text (refusing an existing folder) and returns the rows written."""
    spark = result.sparkSession
    kept = materialize(result)
    write_totals(kept, out or new_output_dir(spark, label), key, value, order_by)
    return kept
