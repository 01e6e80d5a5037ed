"""Quality rules: counts of words, symbols and repeats, and how well public vocabularies fit.

Text that tokenizers' vocabularies fit badly for its language (many tokens for few characters,
characters written as single bytes, few different tokens) is mostly not prose: symbol noise, tables
without content, shouting, repeated words. The usual value of each measure is taken from all
documents of the same language, and a document is rejected when it lies outside a band around it.
"""

from __future__ import annotations

import re
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logscope.llm.texts import map_slices
from logscope.llm.tokens import encoder, fragment_ids, unknown_characters
from logscope.session import read_table, staged

WORD = re.compile("[^\x20\x09-\x0d]+")
SYMBOLS = "#*$%&|<>"
#: Fewer words than this, or more than this percentage of words in repeated 3-word windows, fail.
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: Bands around a language's median: relative for characters per token and for entropy,
#: absolute for the shares of byte fragments and of characters written as bytes.
FERTILITY_BAND = 0.08
ENTROPY_BAND = 0.2
FRAGMENT_BAND = 0.1

MEASURES = (
    "doc_id long, lang string, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
    "n_repeat_words long, n_tokens long, chars_per_token double, fragment_share double, token_entropy double, fallback_share double"
)
#: The measures of how well the vocabularies fit.
FITS = ("chars_per_token", "fragment_share", "token_entropy", "fallback_share")


def quality_report(docs: DataFrame, vocabulary_dir: str | None = None) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text, lang) with its measures and ``kept``.

    ``base_failed`` holds for texts with under 50 words or with most words in 3-word windows that
    occur more than once; ``kept`` needs a text that passed and lies in its language's bands.
    A null or blank text has no words and fails. A null language is a language of its own.
    Repeated rows and repeated ids are judged row by row. Other columns are ignored.
    """
    rows = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["lang"].cast("string").alias("lang"), docs["text"])
    measured = staged(map_slices(rows, partial(_measure, vocabulary_dir), MEASURES), "text-measures")
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )
    judged = measured.withColumn("base_failed", base_failed)
    usual = _medians(judged.where(~F.col("base_failed")))
    distance = F.abs(F.col("chars_per_token") - F.col("usual_chars_per_token"))
    fits = (
        (distance <= FERTILITY_BAND * F.col("usual_chars_per_token"))
        & (F.col("token_entropy") >= (1 - ENTROPY_BAND) * F.col("usual_token_entropy"))
        & (F.col("fragment_share") <= FRAGMENT_BAND + F.col("usual_fragment_share"))
        & (F.col("fallback_share") <= FRAGMENT_BAND + F.col("usual_fallback_share"))
    )
    return (
        judged.join(usual, F.col("lang").eqNullSafe(F.col("usual_lang")), "left")
        .withColumn("kept", ~F.col("base_failed") & F.coalesce(fits, F.lit(False)))
        .drop("usual_lang", *(f"usual_{name}" for name in FITS))
    )


def _medians(judged: DataFrame) -> DataFrame:
    """The median of each measure in each language, to three decimals.

    Rows are counted per rounded value first: the few counts give the same medians on every run,
    and no task receives more than them for a language that holds most of the documents.
    """
    values = F.explode(F.array(*(F.struct(F.lit(name).alias("name"), F.round(name, 3).alias("value")) for name in FITS)))
    counts = judged.select("lang", values.alias("measure")).groupBy("lang", "measure").agg(F.count("*").alias("n"))
    medians = (F.percentile(F.when(F.col("measure.name") == name, F.col("measure.value")), 0.5, F.col("n")).alias(f"usual_{name}") for name in FITS)
    return counts.groupBy(F.col("lang").alias("usual_lang")).agg(*medians)


def keep_good_documents(docs: DataFrame, vocabulary_dir: str | None = None) -> DataFrame:
    """The rows of ``docs`` whose document passes :func:`quality_report`, with all their columns.

    Rows that share an id stay together if one of them passes.
    """
    good = quality_report(docs, vocabulary_dir).where("kept").select(F.col("doc_id").alias("good_id")).distinct()
    return docs.join(good, docs["doc_id"].eqNullSafe(good["good_id"]), "left_semi")


def _measure(vocabulary_dir: str | None, rows: dict) -> dict:
    encode, fragments, unknown = encoder(vocabulary_dir).encode_ordinary, fragment_ids(vocabulary_dir), unknown_characters(vocabulary_dir)
    out = [(doc_id, lang, *_count(text or ""), *_fit(text or "", encode, fragments), fallback_share(text or "", unknown)) for doc_id, lang, text in zip(rows["doc_id"], rows["lang"], rows["text"], strict=True)]
    return dict(zip((field.split()[0] for field in MEASURES.split(", ")), zip(*out, strict=True), strict=True))


def _count(text: str) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, lines seen before, words in repeated 3-word windows."""
    words = WORD.findall(text)
    seen: set[str] = set()
    repeated_lines = 0
    for line in text.split("\n"):
        if line in seen:
            repeated_lines += 1
        elif WORD.search(line):
            seen.add(line)
    return len(words), sum(map(len, words)), sum(map(text.count, SYMBOLS)), repeated_lines, repeated_words(words)


def repeated_words(words: list[str]) -> int:
    """How many words lie in a window of three words that occurs at least twice."""
    if len(words) < 4:
        return 0
    numbers: dict[str, int] = {}
    ids = np.fromiter((numbers.setdefault(word, len(numbers)) for word in words), np.int64, len(words))
    pairs = np.unique(ids[:-1] * len(numbers) + ids[1:], return_inverse=True)[1]
    _, window, times = np.unique(pairs[:-1] * len(numbers) + ids[2:], return_inverse=True, return_counts=True)
    again = times[window] > 1
    covered = np.zeros(len(words), dtype=bool)
    for shift in range(3):
        covered[shift : shift + len(again)] |= again
    return int(covered.sum())


def _fit(text: str, encode, fragments: np.ndarray) -> tuple[int, float, float, float]:
    """Tokens, characters per token, share of byte fragments, entropy of the tokens in bits."""
    ids = np.array(encode(text), dtype=np.int64)
    if not len(ids):
        return 0, 0.0, 0.0, 0.0
    share = np.unique(ids, return_counts=True)[1] / len(ids)
    return len(ids), len(text) / len(ids), float(fragments[ids].mean()), float(-(share * np.log2(share)).sum())


def fallback_share(text: str, unknown: re.Pattern) -> float:
    """The share of a text's characters for which the vocabulary has only bytes."""
    return sum(map(len, unknown.findall(text))) / max(1, len(text))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    return quality_report(read_table(spark, data_dir, "documents"))
