"""Byte-level BPE: texts to token ids and back.

A text is cut into pieces by the vocabulary's pattern, and each piece into single bytes. Then the
adjacent pair with the lowest rank, the leftmost of equals, becomes one token, again and again. A
segment tree over the piece's bytes holds the lowest rank below each of its nodes, so the next pair
is at the root, and a merge changes three leaves and what lies above them. Pieces of any length are
encoded in n log n steps.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logscope.llm.texts import id_and_text, map_slices
from logscope.llm.tokens import SPLIT_PATTERN, read_ranks
from logscope.session import read_table

#: Rank file of a vocabulary for many languages.
VOCABULARY = "byte_bpe_multi_50k.tiktoken"

#: Bytes of pieces whose ids a worker keeps: most words recur.
KEPT_BYTES = 100 << 20
#: Pieces of at most so many bytes are merged many at a time.
SHORT = 64
#: Characters that are cut into pieces, or ids that are decoded, at a time.
PART = 1 << 20

#: What a tree holds where no pair can be merged.
NONE = 1 << 62

_PIECES = regex.compile(SPLIT_PATTERN)
#: A piece never goes on from another character to white space, so a text may be parted there.
_EDGE = regex.compile(r"\S(?=\s)")


def encode_documents(docs: DataFrame, vocabulary_dir: str | None = None, vocabulary: str = VOCABULARY) -> DataFrame:
    """``doc_id`` and ``ids`` of each row: its text's token ids as little-endian unsigned 32-bit integers.

    Special tokens' strings are ordinary text. A null or empty text has no ids. Repeated rows
    give repeated rows. Other columns are ignored.
    """

    def encode(rows: dict) -> dict:
        return {"doc_id": rows["doc_id"], "ids": _vocabulary(vocabulary_dir, vocabulary).encode(rows["text"])}

    return map_slices(id_and_text(docs), encode, "doc_id long, ids binary")


def decode_documents(encoded: DataFrame, vocabulary_dir: str | None = None, vocabulary: str = VOCABULARY) -> DataFrame:
    """``encoded`` (``doc_id``, ``ids``) with the bytes that the ids stand for, ``decoded``.

    Ids cut out of a text may begin or end within a character, so these are bytes, not a string.
    Null ids decode to null; an id that the vocabulary lacks fails the job.
    """

    def decode(rows: dict) -> dict:
        tokens = _vocabulary(vocabulary_dir, vocabulary).tokens
        return rows | {"decoded": [None if ids is None else b"".join(_decoded(ids, tokens)) for ids in rows["ids"]]}

    return map_slices(encoded.select("doc_id", "ids"), decode, "doc_id long, ids binary, decoded binary")


class _Vocabulary:
    """Both directions of a vocabulary, with the ids of pieces met lately."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.pairs = _Pairs(ranks)
        self.known: dict[str, bytes] = {}
        self.known_bytes = 0

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text. Its parts are gathered, so that new pieces are merged many at a time."""
        found: list[list[bytes]] = [[] for _ in texts]
        waiting: list[tuple[int, list[str]]] = []
        chars = 0
        for number, text in enumerate(texts):
            for part in _parts(text):
                waiting.append((number, _PIECES.findall(part)))
                chars += len(part)
                if chars >= PART:
                    self._finish(waiting, found)
                    waiting, chars = [], 0
        self._finish(waiting, found)
        return [b"".join(parts) for parts in found]

    def _finish(self, waiting: list[tuple[int, list[str]]], found: list[list[bytes]]) -> None:
        needed = set().union(*(pieces for _, pieces in waiting))
        if self.known_bytes > KEPT_BYTES:
            self.known, self.known_bytes = {}, 0
        new = list(needed.difference(self.known))
        self.known.update(zip(new, encode_pieces([piece.encode() for piece in new], self.ranks, self.pairs), strict=True))
        self.known_bytes += sum(map(len, new)) + 150 * len(new)
        for number, pieces in waiting:
            found[number].append(b"".join(map(self.known.__getitem__, pieces)))


@lru_cache(maxsize=2)
def _vocabulary(folder: str | None, name: str) -> _Vocabulary:
    return _Vocabulary(read_ranks(folder, name))


class _Pairs:
    """What each two tokens merge into, for many pairs at once."""

    def __init__(self, ranks: dict[bytes, int]):
        merged = {
            ranks[token[:cut]] << 32 | ranks[token[cut:]]: rank
            for token, rank in ranks.items() for cut in range(1, len(token)) if token[:cut] in ranks and token[cut:] in ranks
        }
        self.keys = np.array(sorted(merged), dtype=np.int64)
        self.ranks = np.array([merged[key] for key in self.keys.tolist()], dtype=np.int64)
        self.bytes = np.array([ranks[bytes([byte])] for byte in range(256)], dtype=np.int64)

    def entries(self, left: np.ndarray, right: np.ndarray, at: np.ndarray, there: np.ndarray) -> np.ndarray:
        """The trees' entries for pairs that begin at ``at``; NONE if they don't merge or aren't ``there``."""
        key = left << 32 | right
        near = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(there & (self.keys[near] == key), self.ranks[near] << 32 | at, NONE)


def encode_pieces(pieces: list[bytes], ranks: dict[bytes, int], pairs: _Pairs) -> list[bytes]:
    """The ids of many pieces, as bytes; short ones are merged together, by the lengths of their trees."""
    found: list[bytes] = [b""] * len(pieces)
    sizes: dict[int, list[int]] = {}
    for number, piece in enumerate(pieces):
        if piece in ranks or len(piece) > SHORT:
            found[number] = np.array(encode_piece(piece, ranks), dtype="<u4").tobytes()
        else:
            sizes.setdefault(1 << (len(piece) - 1).bit_length(), []).append(number)
    for leaves, numbers in sizes.items():
        for first in range(0, len(numbers), PART // leaves):
            some = numbers[first : first + PART // leaves]
            for number, ids in zip(some, _merge([pieces[k] for k in some], leaves, pairs), strict=True):
                found[number] = ids
    return found


def _merge(pieces: list[bytes], leaves: int, pairs: _Pairs) -> Iterator[bytes]:
    """:func:`encode_piece` for pieces of up to ``leaves`` bytes, one merge in each of them per step."""
    lengths = np.array([len(piece) for piece in pieces])
    ids = pairs.bytes[np.frombuffer(b"".join(piece.ljust(leaves, b"\0") for piece in pieces), dtype=np.uint8).reshape(-1, leaves)]
    places = np.arange(leaves + 1)
    following, before = np.tile(places + 1, (len(pieces), 1)), np.tile(places - 1, (len(pieces), 1))
    alive = places[:-1] < lengths[:, None]
    tree = np.full((len(pieces), 2 * leaves), NONE)
    tree[:, leaves:-1] = pairs.entries(ids[:, :-1], ids[:, 1:], places[:-2], alive[:, 1:])
    for node in range(leaves - 1, 0, -1):
        tree[:, node] = np.minimum(tree[:, 2 * node], tree[:, 2 * node + 1])

    row = np.flatnonzero(tree[:, 1] < NONE)
    while len(row):
        best = tree[row, 1]
        at = best & 0xFFFFFFFF
        gone = following[row, at]
        end = following[row, gone]
        previous = before[row, at]
        ids[row, at], following[row, at], before[row, end], alive[row, gone] = best >> 32, end, at, False
        tree[row, leaves + gone] = NONE
        tree[row, leaves + at] = pairs.entries(ids[row, at], ids[row, np.minimum(end, leaves - 1)], at, end < lengths[row])
        inner = previous >= 0
        tree[row[inner], leaves + previous[inner]] = pairs.entries(ids[row, previous], ids[row, at], previous, inner)[inner]
        rows, node = np.tile(row, 3), leaves + np.concatenate([gone, at, np.where(inner, previous, at)])
        for _ in range(leaves.bit_length() - 1):
            node >>= 1
            tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])
        row = row[tree[row, 1] < NONE]

    data, ends = ids[alive].astype("<u4").tobytes(), 4 * np.cumsum(alive.sum(axis=1))
    return (data[start:end] for start, end in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True))


def encode_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of one piece: its own if the vocabulary has it whole, or those that merging leaves."""
    if piece in ranks:
        return [ranks[piece]]
    length = len(piece)
    leaves = 1 << (length - 1).bit_length()
    # a pair is known by where it begins; rank and place in one number order pairs as they are merged
    tree = [NONE] * (2 * leaves)
    for at in range(length - 1):
        rank = ranks.get(piece[at : at + 2])
        if rank is not None:
            tree[leaves + at] = rank << 32 | at
    for node in range(leaves - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])

    def put(at: int, value: int) -> None:
        node = leaves + at
        tree[node] = value
        while node > 1:
            node >>= 1
            least = min(tree[2 * node], tree[2 * node + 1])
            if tree[node] == least:
                break
            tree[node] = least

    def pair(at: int, end: int) -> int:
        rank = ranks.get(piece[at:end])
        return NONE if rank is None else rank << 32 | at

    ends = list(range(1, length + 1))
    before = list(range(-1, length))
    while tree[1] < NONE:
        at = tree[1] & 0xFFFFFFFF
        gone = ends[at]
        end = ends[at] = ends[gone]
        before[end] = at
        put(gone, NONE)
        put(at, pair(at, ends[end]) if end < length else NONE)
        if at:
            put(before[at], pair(before[at], end))
    ids, at = [], 0
    while at < length:
        ids.append(ranks[piece[at : ends[at]]])
        at = ends[at]
    return ids


def _parts(text: str) -> Iterator[str]:
    start = 0
    while start < len(text):
        edge = _EDGE.search(text, start + PART)
        end = edge.end() if edge else len(text)
        yield text[start:end]
        start = end


def _decoded(ids: bytes, tokens: dict[int, bytes]) -> Iterator[bytes]:
    numbers = np.frombuffer(ids, dtype="<u4")
    for start in range(0, len(numbers), PART):
        yield b"".join(map(tokens.__getitem__, numbers[start : start + PART].tolist()))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids, and of the bytes that they decode to."""
    decoded = decode_documents(encode_documents(read_table(spark, data_dir, "documents")))
    count = (F.octet_length("ids") / 4).cast("long")
    return decoded.select("doc_id", count.alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
