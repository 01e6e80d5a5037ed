"""Search for fixed texts in many files, opening only those that an index of trigrams does not rule out."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logscope.operators.ngrams import ngram_column
from logscope.session import staged

#: Files that a query lists by name at most.
NAMED_FILES = 10_000


def candidate_files(index: DataFrame, files: DataFrame, texts: Sequence[str], n: int = 3) -> DataFrame:
    """``(file_path, search_text)`` of the files that may hold each text.

    ``index`` has ``ngram`` and ``file_path`` for the grams inside words. A file that holds a text holds all
    of its grams, so the posting lists of a text's grams are intersected. A text too short for a
    gram rules out none of ``files`` (``file_path``).
    """
    spark = index.sparkSession
    searched = spark.createDataFrame([(text,) for text in dict.fromkeys(texts)], "search_text string")
    grams = searched.select("search_text", F.array_distinct(ngram_column("search_text", n, drop_last=False)).alias("grams")).collect()
    wanted = [(row.search_text, gram, len(row.grams)) for row in grams for gram in row.grams]
    listed = index.where(F.col("ngram").isin(sorted({gram for _, gram, _ in wanted}))).select("ngram", "file_path")
    posted = listed.join(spark.createDataFrame(wanted, "search_text string, wanted string, n_grams int"), F.col("ngram") == F.col("wanted"))
    found = posted.groupBy("file_path", "search_text", "n_grams").agg(F.count("*").alias("n")).where("n = n_grams").select("file_path", "search_text")
    short = [F.lit(row.search_text) for row in grams if not row.grams]
    return found.unionAll(files.select("file_path", F.explode(F.array(*short)).alias("search_text"))) if short else found


def matching_lines(lines: DataFrame, candidates: DataFrame) -> DataFrame:
    """Each line of a candidate file with each search text that it holds, compared by code points.

    If ``lines`` is partitioned by ``file_path``, only the candidates' partitions are read. Up to
    ``NAMED_FILES`` of them are named in the query for that; beyond, so much matches that all are read.
    """
    wanted = staged(candidates.withColumnRenamed("file_path", "candidate"), "candidate-files")
    names = [row.candidate for row in wanted.select("candidate").distinct().limit(NAMED_FILES + 1).collect()]
    if len(names) <= NAMED_FILES:
        lines = lines.where(F.col("file_path").isin(names))
    return lines.join(wanted, F.col("file_path") == F.col("candidate")).where(F.contains("line", "search_text")).drop("candidate")
