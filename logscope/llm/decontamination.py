"""Benchmark decontamination: finds documents that quote items of a test set, edits included.

The q-gram lemma: a passage within ``e`` edits of a window of an item shares so many character
q-grams with it, all close to one diagonal of (place in the document) - (place in the item). Shared
q-grams are counted in overlapping bands of diagonals; bands with enough of them are aligned
character by character, which settles the matter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logscope.llm.texts import id_and_text, map_slices
from logscope.session import read_table, staged

Q = 12
#: An item counts as quoted where a window of this many of its characters (all, if it has fewer)
#: occurs with one edit in EDIT_SHARE characters at most, wherever in the item it begins.
WINDOW = 96
EDIT_SHARE = 16
#: Diagonals from one band to the next, more than the edits of a window. A band is twice as wide.
STEP = 8
#: Most characters of documents, or of items, that a window's shared q-grams extend over.
REACH = WINDOW + 2 * STEP
#: Characters of items that are searched for in one pass over the documents.
BLOCK_CHARS = 1_000_000
#: Pairs of equal q-grams that are counted at a time, and the characters of items to which a
#: stretch of a document is compared at a time where it has more.
PAIRS = 1 << 20
PART_CHARS = 1 << 13

FOUND = "doc_id long, item_id long, start long, end long, edits long"

#: Lower case where that is one character, and white space as a blank, for the first 65,536 code points.
_FOLD = np.array([ord(" ") if chr(c).isspace() else ord(chr(c).lower()) if len(chr(c).lower()) == 1 else c for c in range(1 << 16)], dtype=np.uint32)


def quoted_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per passage of a document that quotes a benchmark item: where, and with how many edits.

    ``start`` and ``end`` bound the quoted part in characters, to within its edits; ``edits`` is
    the number in its best window. Case and the kind of white space don't matter; a run
    of white space counts as one character, a run of any other character as three at most. Null and
    empty texts quote nothing and are not quoted, nor are items of fewer than 12 characters. Items are taken in blocks of bounded size, each searched
    for in all documents before the next one is read, so the test set may be of any size. Repeated
    documents give repeated rows. Other columns are ignored.
    """
    found = None
    for items in _blocks(benchmark):
        part = staged(map_slices(id_and_text(docs), _Search(items), FOUND), "quoted-items")
        found = part if found is None else found.unionAll(part)
    return docs.sparkSession.createDataFrame([], FOUND) if found is None else found


def drop_quoting_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that quote no benchmark item, with all their columns.

    Rows that share a doc_id, null included, stay or go together.
    """
    quoting = quoted_items(docs, benchmark).select(F.col("doc_id").alias("quoting_id")).distinct()
    return docs.join(quoting, docs["doc_id"].eqNullSafe(quoting["quoting_id"]), "left_anti")


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    block, chars = [], 0
    for item_id, text in benchmark.select(benchmark["item_id"].cast("long"), benchmark["text"]).where(F.length("text") >= Q).toLocalIterator():
        block.append((item_id, text))
        chars += len(text)
        if chars >= BLOCK_CHARS:
            yield block
            block, chars = [], 0
    if block:
        yield block


def _codes(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The characters that are compared, and where in the text each one is."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")
    codes = np.where(codes < len(_FOLD), _FOLD[np.minimum(codes, len(_FOLD) - 1)], codes)
    kept = np.ones(len(codes), dtype=bool)
    same = codes[1:] == codes[:-1]
    kept[1:] = ~same
    kept[3:] |= (codes[3:] != ord(" ")) & ~(same[2:] & same[1:-1] & same[:-2])
    kept[1:3] |= codes[1:3] != ord(" ")
    places = np.flatnonzero(kept)
    return codes[places], places


def _joined(texts: list[np.ndarray], margin: int) -> tuple[np.ndarray, np.ndarray]:
    """All texts' characters in one array, zeros before, between and after them, and where each begins."""
    starts = np.cumsum([margin, *(len(text) + Q for text in texts)])
    codes = np.zeros(starts[-1] + margin, dtype=np.uint32)
    for start, text in zip(starts, texts, strict=False):
        codes[start : start + len(text)] = text
    return codes, starts[:-1]


def _grams(codes: np.ndarray) -> np.ndarray:
    """A hash of the 12 characters from each position on."""
    a, b, c, d = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93))
    two = codes[:-1] * a + codes[1:]
    four = (two[:-2] ^ (two[:-2] >> np.uint64(29))) * b + two[2:]
    eight = (four[:-4] ^ (four[:-4] >> np.uint64(31))) * c + four[4:]
    return (eight[:-4] ^ (eight[:-4] >> np.uint64(30))) * d + four[8:]


class _Search:
    """Finds the items of one block in documents; the index is built once in each task."""

    def __init__(self, items: list[tuple[int, str]]):
        self.items, self.index = items, None

    def _build(self) -> None:
        texts = [_codes(text)[0] for _, text in self.items]
        self.lengths = np.array([len(text) for text in texts])
        self.codes, self.starts = _joined(texts, 0)
        grams = _grams(self.codes)
        places = np.concatenate([np.arange(start, start + length - Q + 1) for start, length in zip(self.starts, self.lengths, strict=True)])
        places = places[np.argsort(grams[places], kind="stable")]
        self.index, rank, self.times = np.unique(grams[places], return_inverse=True, return_counts=True)
        self.places = places
        self.ranked = rank << 32 | places  # ascending
        self.known = np.zeros(1 << 22, dtype=bool)
        self.known[self.index >> np.uint64(42)] = True
        self.window = np.minimum(self.lengths, WINDOW)
        # with more edits than this, a window may share no q-gram at all
        self.edits = np.minimum(self.window // EDIT_SHARE, (self.window - Q) // Q)
        self.shared = self.window - Q + 1 - Q * self.edits

    def __call__(self, rows: dict) -> dict:
        if self.index is None:
            self._build()
        texts, origins = zip(*map(_codes, rows["text"]), strict=True)
        codes, begins = _joined(texts, int(self.lengths.max()) + 2 * STEP)
        bands = self._dense_bands(_grams(codes))
        out: list[list[int]] = []
        last = None
        for row, number, start, end, edits in sorted(set(self._aligned(codes, begins, bands))):
            there = origins[row]
            start, end = int(there[min(start, len(there) - 1)]), int(there[min(end, len(there)) - 1]) + 1
            if last == (row, number) and start <= out[-1][3]:
                out[-1][3:] = max(out[-1][3], end), min(out[-1][4], edits)
            else:
                out.append([rows["doc_id"][row], self.items[number][0], start, end, edits])
                last = row, number
        return dict(zip(("doc_id", "item_id", "start", "end", "edits"), zip(*out, strict=True) if out else [[]] * 5, strict=True))

    def _dense_bands(self, grams: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
        """Item, first diagonal and the shared q-grams' places in the item, of bands that share enough with it.

        Text that repeats itself shares a q-gram with very many places. Then the pairs are counted for
        a stretch of text and a part of the items at a time, which overlap by more than a window.
        """
        if not len(self.index):
            return
        at = np.flatnonzero(self.known[grams >> np.uint64(42)])
        near = np.minimum(np.searchsorted(self.index, grams[at]), len(self.index) - 1)
        exact = self.index[near] == grams[at]
        at, near = at[exact], near[exact]
        pairs = np.cumsum(self.times[near])
        first = 0
        while first < len(at):
            before = pairs[first - 1] if first else 0
            end = int(max(np.searchsorted(pairs, before + PAIRS, side="right"), np.searchsorted(at, at[first] + 2 * REACH)))
            part = PART_CHARS if pairs[end - 1] - before > PAIRS else len(self.codes)
            for low in range(0, len(self.codes), part):
                yield from self._counted(at[first:end], near[first:end], low, low + part + REACH)
            if end == len(at):
                return
            first = int(np.searchsorted(at, at[end] - REACH))

    def _counted(self, at: np.ndarray, near: np.ndarray, low: int, high: int) -> Iterator[tuple[int, int, np.ndarray]]:
        """The dense bands of the q-grams ``near`` at ``at``, and their places from ``low`` to ``high`` in the items."""
        first = np.searchsorted(self.ranked, near << 32 | low)
        times = np.searchsorted(self.ranked, near << 32 | high) - first
        # each shared q-gram once per place in the items
        nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        place = self.places[np.repeat(first, times) + nth]
        item = np.searchsorted(self.starts, place, side="right") - 1
        band = (np.repeat(at, times) - (place - self.starts[item])) // STEP
        keys, hit, shared = np.unique(np.concatenate([item << 40 | band, item << 40 | (band - 1)]), return_inverse=True, return_counts=True)
        dense = np.flatnonzero(shared >= self.shared[keys >> 40])
        places = np.tile(place - self.starts[item], 2)[np.argsort(hit, kind="stable")]
        ends = np.cumsum(shared)
        for k in dense.tolist():
            yield int(keys[k] >> 40), int(keys[k] & ((1 << 40) - 1)) * STEP, places[ends[k] - shared[k] : ends[k]]

    def _offsets(self, number: int, places: np.ndarray) -> list[int]:
        """Where the windows of an item begin that hold enough of the shared q-grams.

        Of windows amid an exact copy, one in half a window is enough.
        """
        window, length = int(self.window[number]), int(self.lengths[number])
        there = np.zeros(length - Q + 2, dtype=np.int64)
        there[places + 1] = 1
        before, grams = np.cumsum(there), window - Q + 1
        shared = before[grams:] - before[:-grams]
        inside = np.zeros(len(shared), dtype=bool)
        inside[1:-1] = (shared[:-2] == grams) & (shared[1:-1] == grams) & (shared[2:] == grams)
        inside[:: WINDOW // 2] = False
        return np.flatnonzero((shared >= self.shared[number]) & ~inside).tolist()

    def _aligned(self, codes: np.ndarray, begins: np.ndarray, bands: Iterator[tuple[int, int, np.ndarray]]) -> Iterator[tuple[int, int, int, int, int]]:
        """Row, item, start, end and edits of each window of the items that really occurs."""
        tasks: dict[int, list[tuple[int, int, int]]] = {}
        for number, first, places in bands:
            window = int(self.window[number])
            some = tasks.setdefault(window, [])
            some += [(number, offset, first) for offset in self._offsets(number, places)]
            while len(some) >= 4096:
                yield from self._align(codes, begins, window, some[:4096])
                del some[:4096]
        for window, some in tasks.items():
            if some:
                yield from self._align(codes, begins, window, some)

    def _align(self, codes: np.ndarray, begins: np.ndarray, window: int, some: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int, int, int]]:
        number, offset, first = np.array(some).T
        pattern = self.codes[(self.starts[number] + offset)[:, None] + np.arange(window)]
        text = codes[(first + offset)[:, None] + np.arange(window + 2 * STEP)]
        edits, shift = banded_edits(pattern, text)
        for n in np.flatnonzero(edits <= self.edits[number]):
            start = int(first[n] + offset[n] + shift[n])
            row = int(np.searchsorted(begins, start + window // 2, side="right")) - 1
            start = max(0, start - int(begins[row]))
            yield row, int(number[n]), start, start + window, int(edits[n])


def banded_edits(pattern: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least edits between each row of ``pattern`` and a part of the same row of ``text``.

    ``text`` is longer by the width of the band; alignments stay on as many diagonals. Also returns
    the diagonal on which the best alignment ends.
    """
    width = text.shape[1] - pattern.shape[1]
    steps = np.arange(width)
    cost = np.zeros((len(pattern), width), dtype=np.int64)
    for j in range(pattern.shape[1]):
        best = cost + (pattern[:, j, None] != text[:, j : j + width])
        best[:, :-1] = np.minimum(best[:, :-1], cost[:, 1:] + 1)
        cost = np.minimum.accumulate(best - steps, axis=1) + steps
    return cost.min(axis=1), cost.argmin(axis=1)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that quotes an item of the benchmark, and where."""
    return quoted_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
