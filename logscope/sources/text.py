"""Plain-text sources and sinks: lines, and ``key<TAB>value`` total files."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from logscope.functions.logfields import whole_number

# Hadoop's text output separates key and value by one tab.
KEY_VALUE_SEPARATOR = "\t"


def read_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """Files or folders of text as one ``line`` column; inputs are concatenated, duplicates kept."""
    if not paths:
        raise ValueError("read_lines needs at least one path")
    return spark.read.text(list(paths)).withColumnRenamed("value", "line")


def write_lines(df: DataFrame, path: str, col: str = "line") -> None:
    """Writes one text line per row; refuses an existing folder."""
    df.select(F.col(col).alias("value")).write.mode("errorifexists").text(path)


def write_totals(df: DataFrame, path: str, key: str, value: str, order_by: list | None = None) -> None:
    """Writes ``key<TAB>value`` lines ordered by key (or ``order_by``), refusing an existing folder.

    The global sort range-partitions the rows, so part files follow key order and lines
    within a file do too: reading the files in name order gives the whole sorted output.
    """
    order = order_by if order_by is not None else [F.col(key).asc()]
    text = F.concat_ws(KEY_VALUE_SEPARATOR, F.col(key).cast("string"), F.col(value).cast("string"))
    df.orderBy(*order).select(text.alias("value")).write.mode("errorifexists").text(path)


def read_key_values(spark: SparkSession, path: str, key: str, value: str, key_type: str = "string") -> DataFrame:
    """Reads back what :func:`write_totals` wrote: split at the last tab, value as a bigint."""
    line = F.col("value")
    return spark.read.text(path).select(
        F.regexp_extract(line, r"^(.*)\t[^\t]*$", 1).cast(key_type).alias(key),
        F.regexp_extract(line, r"\t([^\t]*)$", 1).cast("bigint").alias(value),
    )


def parse_totals(lines: DataFrame, line_col: str = "line", observation: Observation | None = None) -> DataFrame:
    """``key total`` text lines as rows ``(key, total)``.

    Lines split at runs of white space (a leading blank gives an empty first token;
    trailing empty tokens are dropped). Lines with fewer than two tokens are skipped.
    A second token that is not a whole number within bigint range is skipped and counted
    in ``observation`` as ``bad_totals``; further tokens are ignored.
    """
    tokens = F.split(F.regexp_replace(F.col(line_col), r"\s+$", ""), r"\s+", -1)
    parsed = lines.select(
        F.get(tokens, 0).alias("key"),
        F.get(tokens, 1).alias("total_text"),
    ).where(F.col("total_text").isNotNull())
    parsed = parsed.withColumn("total", whole_number(F.col("total_text")))
    if observation is not None:
        parsed = parsed.observe(observation, F.count_if(F.col("total").isNull()).alias("bad_totals"))
    return parsed.where(F.col("total").isNotNull()).select("key", "total")


def read_totals(spark: SparkSession, *paths: str, observation: Observation | None = None) -> DataFrame:
    """Reads total files written by earlier byte-sum runs (see :func:`parse_totals`)."""
    return parse_totals(read_lines(spark, *paths), "line", observation)
