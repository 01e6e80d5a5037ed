"""Removal of passages that occur more than once in a corpus, by hashed lines and paragraphs.

Texts are cut into small units at line ends and punctuation. Consecutive units that together have
enough words form a paragraph; its words, without case and punctuation, give a digest. Of all
places with the same digest the earliest stays, by doc_id and position, and the others are removed.
Because paragraphs begin at every unit, a passage is found wherever it was pasted.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from logscope.llm.shingles import run_hashes, word_runs
from logscope.llm.texts import id_and_text, map_slices
from logscope.session import read_table, staged

#: Least words of a paragraph. Shorter repeats are ordinary phrases.
MIN_WORDS = 20

PARAGRAPHS = "digest long, doc_id long, start int, end int, again boolean"


def repeated_passages(docs: DataFrame) -> DataFrame:
    """One row per passage to remove: ``doc_id``, ``start``, ``end`` and ``first_doc_id``.

    Offsets count characters of the original text, end exclusive. ``first_doc_id`` is the least
    document that keeps a part of the passage; it is the document itself for repeats within one.
    Null, empty and short texts have no paragraphs. Rows that repeat a doc_id count as one document,
    and rows without one are never removed. Other columns are ignored.
    """
    paragraphs = staged(map_slices(id_and_text(docs).where("doc_id IS NOT NULL"), _paragraphs, PARAGRAPHS), "paragraphs")
    shared = paragraphs.groupBy(F.col("digest").alias("shared")).agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    elsewhere = paragraphs.join(shared, F.col("digest") == F.col("shared")).where("doc_id > first OR again")
    within = paragraphs.where("again").withColumn("first", F.col("doc_id"))
    columns = ["doc_id", "start", "end", "first"]
    return _merged(elsewhere.select(*columns).unionAll(within.select(*columns)))


def _merged(places: DataFrame) -> DataFrame:
    """Overlapping and adjoining places of each document as one."""
    earlier = Window.partitionBy("doc_id").orderBy("start", "end")
    reached = F.max("end").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(F.col("start") <= reached, 0).otherwise(1)
    return (
        places.withColumn("begins", begins)
        .withColumn("passage", F.sum("begins").over(earlier.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .groupBy("doc_id", "passage")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.min("first").alias("first_doc_id"))
        .drop("passage")
    )


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with all columns, its texts without the passages of :func:`repeated_passages`."""
    spans = repeated_passages(docs).groupBy(F.col("doc_id").alias("in_doc")).agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("removed"))
    text, removed = docs["text"], spans["removed"]
    ends = F.concat(F.array(F.lit(0)), removed["end"])
    starts = F.concat(removed["start"], F.array(F.length(text)))
    rest = F.array_join(F.zip_with(ends, starts, lambda a, b: F.substring(text, a + 1, b - a)), "")
    cleaned = F.when(removed.isNull(), text).otherwise(rest)
    return docs.join(spans, docs["doc_id"] == spans["in_doc"], "left").select(
        *(cleaned.alias(name) if name == "text" else docs[name] for name in docs.columns)
    )


def _paragraphs(rows: dict) -> dict:
    columns: list[list[np.ndarray]] = [[] for _ in range(5)]
    for doc_id, text in zip(rows["doc_id"], rows["text"], strict=True):
        words = word_runs(text)
        if len(words.hashes) < MIN_WORDS:
            continue
        last = np.flatnonzero(words.ends_unit)
        first = np.concatenate([[0], last[:-1] + 1])
        until = np.searchsorted(last, first + MIN_WORDS - 1)
        first, until = first[until < len(last)], last[until[until < len(last)]]
        digests = run_hashes(words.hashes, first, until + 1)
        again = np.ones(len(digests), dtype=bool)
        again[np.unique(digests, return_index=True)[1]] = False
        for column, values in zip(columns, (digests.view(np.int64), np.full(len(digests), doc_id), words.starts[first], words.ends[until], again), strict=True):
            column.append(values)
    return {name.split()[0]: np.concatenate(column) if column else [] for name, column in zip(PARAGRAPHS.split(", "), columns, strict=True)}


def repeated_document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every passage of the documents that an earlier place already has."""
    return repeated_passages(read_table(spark, data_dir, "documents"))
