"""Packing of documents into training sequences by the sum-of-squares rule.

A document goes where the squares of the numbers of open sequences per remaining gap add up to
the least. That keeps all gaps about equally frequent, so a document of any length soon finds one
that it fills, and hardly any room is lost.
"""

from __future__ import annotations

import zlib
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logscope.llm.texts import id_and_text, map_slices
from logscope.llm.tokens import encoder
from logscope.session import read_table, staged

SEQUENCE_TOKENS = 2048
END_TOKEN = 0
#: Pieces that one task packs. Each task loses part of a sequence or two at its end.
PIECES_PER_TASK = 50_000

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def pack_documents(docs: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS, vocabulary_dir: str | None = None) -> DataFrame:
    """One row per piece of a document: its tokens' place in the document and in a sequence.

    Every document is encoded, ended by token 0, and only cut if it is longer than a sequence;
    then all pieces but the first fill a sequence each. A null or empty text is the end token
    alone. Repeated rows are packed as often as they occur. Other columns are ignored.
    """
    pieces = staged(map_slices(id_and_text(docs), partial(_cut, vocabulary_dir, sequence_tokens), PIECES), "pieces")
    tasks = max(1, -(-pieces.count() // PIECES_PER_TASK))
    dealt = pieces.withColumn("task", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(tasks)))

    # pandas would turn ids beside a null into floating-point numbers
    dealt = dealt.withColumns({"no_id": F.col("doc_id").isNull(), "doc_id": F.coalesce("doc_id", F.lit(0))})

    def place(key: tuple, some: pd.DataFrame) -> pd.DataFrame:
        return _place(int(key[0]), some.drop(columns="task"), sequence_tokens)

    placed = dealt.groupBy("task").applyInPandas(place, f"{PIECES}, no_id boolean, sequence_id long, offset long")
    return placed.withColumn("doc_id", F.when(~F.col("no_id"), F.col("doc_id"))).drop("no_id")


def _cut(vocabulary_dir: str | None, most: int, rows: dict) -> dict:
    encode = encoder(vocabulary_dir).encode_ordinary
    out = []
    for doc_id, text in zip(rows["doc_id"], rows["text"], strict=True):
        ids = np.array([*encode(text), END_TOKEN], dtype="<u4")
        start, end = 0, (len(ids) - 1) % most + 1
        for piece in range(-(-len(ids) // most)):
            out.append((doc_id, piece, start, end - start, zlib.crc32(ids[start:end].tobytes())))
            start, end = end, end + most
    return dict(zip((field.split()[0] for field in PIECES.split(", ")), zip(*out, strict=True), strict=True))


def _place(task: int, pieces: pd.DataFrame, most: int) -> pd.DataFrame:
    """The pieces with their sequences and offsets, by the order that needs fewer sequences."""
    pieces = pieces.sort_values(["doc_id", "piece", "ids_crc32"])
    lengths = pieces["length"].to_numpy()
    tried = [(order, *sum_of_squares(lengths[order], most)) for order in (_order(lengths, 0.1), _order(lengths, 1.0))]
    order, bins, offsets = min(tried, key=lambda result: result[1].max())
    return pieces.iloc[order].assign(sequence_id=(task << 32) + bins, offset=offsets)


def _order(lengths: np.ndarray, share: float) -> np.ndarray:
    """Shuffled, but this share of the shortest last and the longest of them first: they fill what is open."""
    order = np.random.default_rng(0).permutation(len(lengths))
    short = lengths[order] <= np.quantile(lengths, share)
    last = order[short]
    return np.concatenate([order[~short], last[np.argsort(-lengths[last], kind="stable")]])


def sum_of_squares(lengths: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each length, in the given order, and its offset there."""
    open_bins: list[list[int]] = [[] for _ in range(most + 1)]
    count = np.zeros(most + 1, dtype=np.int64)
    bins, offsets = np.empty(len(lengths), dtype=np.int64), np.empty(len(lengths), dtype=np.int64)
    made = 0
    for k, length in enumerate(lengths.tolist()):
        # growth of the sum when a bin with gap g becomes one with gap g - length; full bins don't count
        growth = 2 * (count[: most + 1 - length] - count[length:]) + 2
        growth[0] -= 1 + 2 * count[0]
        growth[count[length:] == 0] = np.iinfo(np.int64).max
        growth[-1] = 2 * count[most - length] + 1 if length < most else 0
        gap = int(growth.argmin()) + length
        if gap == most:
            number, made = made, made + 1
        else:
            number = open_bins[gap].pop()
            count[gap] -= 1
        bins[k], offsets[k] = number, most - gap
        if gap > length:
            open_bins[gap - length].append(number)
            count[gap - length] += 1
    return bins, offsets


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2,048 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"))
