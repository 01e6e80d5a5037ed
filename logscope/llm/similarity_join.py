"""Near duplicates: a similarity join of word shingles along chosen paths.

Every text is a set of hashed five-word shingles. A hash picks a few shingles of each set, the same
ones in similar sets, and texts that picked the same shingle meet in a bucket. Buckets that are too
large because many dissimilar texts share a passage are split again: each set goes on along one more
picked shingle, so two sets stay together with a chance equal to their similarity.
What remains is compared pair by pair, with exact similarities.

The chance that a similar pair never meets falls with the number of picks (the repeated runs of the
method, all made at once): with ``RUNS`` runs it is below exp(-RUNS) for texts at the threshold. Texts
made of nothing but common passages have all their buckets split; they start more runs there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logscope.llm.components import connected_components
from logscope.llm.shingles import mix, shingle_set
from logscope.llm.texts import id_and_text, map_slices
from logscope.session import read_table, staged

WORDS = 5
SIMILARITY = 0.8
#: Expected picks that a pair at the threshold has in common; one in exp(RUNS) such pairs is missed.
RUNS = 10
#: Larger buckets are split, unless their texts are similar; then they are compared in blocks.
BUCKET = 1000
#: Splits after which a bucket is compared as it is.
SPLITS = 12
#: Runs that go on from a path where most paths of a set lead to crowded buckets.
MORE_RUNS = 4
#: Bytes of sets that are compared in one call.
CHUNK_BYTES = 8 << 20

SETS = "doc_id long, set_id long, size int, sketch long, picks array<long>"


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``class_id``, ``n_links`` and ``copy_of``.

    Two documents are linked if the Jaccard similarity of their sets of five-word shingles is at
    least 0.8. ``n_links`` counts the other rows that a row is linked with, ``class_id`` is the least
    doc_id that links lead to, and ``copy_of`` the least doc_id with the very same set. Texts of
    under five words are one shingle. Null texts and texts without words are linked with nothing;
    each is its own class. Repeated rows are copies of each other. Other columns are ignored.
    """
    rows = staged(map_slices(id_and_text(docs), _describe, SETS), "shingle-sets")
    sets = staged(
        rows.where("size > 0").groupBy("set_id").agg(
            F.count("*").alias("copies"), F.min("doc_id").alias("copy_of"), F.first("size").alias("size"),
            F.first("sketch").alias("sketch"), F.first("picks").alias("picks"),
        ),
        "distinct-sets",
    )
    compared = staged(_compare(docs, sets), "set-links")
    links = compared.groupBy("set_id").agg(F.sum("links").alias("links"))
    classes = connected_components(compared.select(F.col("set_id").alias("a"), F.col("least").alias("b")))
    labelled = (
        sets.select("set_id", "copies", "copy_of")
        .join(links, "set_id", "left")
        .join(classes, F.col("set_id") == F.col("node"), "left")
        .select("set_id", "copy_of", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "set_id").alias("component"))
    )
    labelled = staged(labelled, "set-classes")
    ids = labelled.groupBy("component").agg(F.min("copy_of").alias("class_id"))
    found = labelled.join(ids, "component").select("set_id", "class_id", "n_links", "copy_of")
    return rows.select("doc_id", F.when(F.col("size") > 0, F.col("set_id")).alias("set_id")).join(found, "set_id", "left").select(
        "doc_id",
        F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("copy_of", "doc_id").alias("copy_of"),
    )


def keep_one_of_each_class(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with the least doc_id of their near-duplicate class, with all columns.

    Rows without a doc_id stay, and rows that repeat an id stay or go together.
    """
    extra = near_duplicates(docs).where("doc_id != class_id").select(F.col("doc_id").alias("extra_id")).distinct()
    return docs.join(extra, docs["doc_id"] == extra["extra_id"], "left_anti")


def _id(shingles: np.ndarray) -> int:
    """One hash of a whole set; 64 bits confuse about two pairs among ten billion texts."""
    return int(mix(np.array([mix(shingles, 1).sum(), len(shingles)], dtype=np.uint64), 2).sum(dtype=np.uint64).astype(np.int64))


def _picked(shingles: np.ndarray) -> np.ndarray:
    """The shingles that a set begins with: hashes below a bound that depends on its size."""
    bound = min(1.0, RUNS / SIMILARITY / max(1, len(shingles))) * 2**64
    hashes = mix(shingles, 3)
    return mix(hashes[hashes <= np.uint64(min(bound, 2**64 - 2**12))], 4).view(np.int64)


def _describe(rows: dict) -> dict:
    out: dict[str, list] = {name: [] for name in ("doc_id", "set_id", "size", "sketch", "picks")}
    for doc_id, text in zip(rows["doc_id"], rows["text"], strict=True):
        shingles = shingle_set(text, WORDS)
        sketch = int(mix(shingles, 5).min().astype(np.int64)) if len(shingles) else 0
        for column, value in zip(out.values(), (doc_id, _id(shingles), len(shingles), sketch, _picked(shingles)), strict=True):
            column.append(value)
    return out


def _compare(docs: DataFrame, sets: DataFrame) -> DataFrame:
    """Links of each set, counted in the one bucket responsible for the pair, and its least relative."""
    paths = sets.select("set_id", "sketch", F.explode("picks").alias("path"))
    crowded = staged(_met(paths), "buckets")
    wanted = crowded.select("set_id").distinct().join(sets.select("set_id", "copy_of", "copies"), "set_id")
    texts = id_and_text(docs).withColumnRenamed("doc_id", "id").join(wanted, F.col("id").eqNullSafe(F.col("copy_of")))
    bodies = map_slices(texts.select("set_id", "copies", "text"), _bodies, "set_id long, copies long, shingles binary")
    # a repeated row brings its set again
    bodies = staged(bodies.dropDuplicates(["set_id"]), "set-bodies")

    ready = crowded.where("NOT split")
    picks = sets.select("set_id", F.size("picks").alias("picks"))
    for number in range(SPLITS):
        split = crowded.where("split")
        if split.isEmpty():
            break
        again = split.groupBy("set_id", "sketch").agg(F.collect_list("path").alias("paths")).join(bodies, "set_id")
        runs = F.lit(1)
        if number == 0:
            again = again.join(picks, "set_id")
            runs = F.when(2 * F.size("paths") > F.col("picks"), MORE_RUNS).otherwise(1)
        paths = map_slices(again.select("set_id", "sketch", "paths", runs.alias("runs"), "shingles"), _split, "set_id long, sketch long, path long")
        crowded = staged(_met(paths), "buckets")
        ready = ready.unionAll(crowded.where("NOT split"))
    ready = _distinct_buckets(ready.unionAll(crowded.where("split")))

    # a bucket of n blocks is compared in parts, one for each pair of blocks
    blocks = F.greatest(F.lit(1), F.ceil(F.col("members") / BUCKET)).cast("int")
    block = F.pmod(F.xxhash64("set_id"), blocks).cast("int")
    members = ready.select("set_id", "path", blocks.alias("blocks"), block.alias("block"))
    places = members.groupBy("set_id").agg(F.collect_list(F.struct("path", "blocks", "block")).alias("places"))
    placed = places.join(bodies, "set_id").select(
        "set_id", "copies", "shingles", F.col("places.path").alias("paths"), F.explode("places").alias("place")
    )
    parts = placed.select(
        "set_id", "copies", "shingles", "paths", "place.path", "place.block",
        F.explode(F.sequence(F.lit(0), F.col("place.blocks") - 1)).alias("other"),
    )
    size = ready.join(bodies.select("set_id", F.length("shingles").alias("bytes")), "set_id").agg(F.sum("bytes")).first()[0] or 0
    chunks = max(1, -(-size // CHUNK_BYTES))
    low, high = F.least("block", "other"), F.greatest("block", "other")
    dealt = parts.withColumns({"low": low, "high": high}).withColumn("chunk", F.pmod(F.xxhash64("path", "low", "high"), F.lit(chunks)))
    return dealt.drop("other").groupBy("chunk").applyInPandas(_links, "set_id long, least long, links long")


def _met(paths: DataFrame) -> DataFrame:
    """The paths on which at least two sets meet, and whether their bucket must be split.

    How often two sets of a bucket have the same sketch estimates their average similarity. Splitting
    separates sets that merely share a passage, not ones that are similar throughout.
    """
    same = paths.groupBy("path", "sketch").agg(F.count("*").alias("n"))
    buckets = same.groupBy("path").agg(F.sum("n").alias("members"), F.sum(F.col("n").cast("double") * F.col("n")).alias("alike")).where("members > 1")
    split = (F.col("members") > BUCKET) & (F.col("alike") < F.col("members").cast("double") * F.col("members") / 2)
    return paths.join(buckets, "path").select("set_id", "sketch", "path", "members", split.alias("split"))


def _distinct_buckets(ready: DataFrame) -> DataFrame:
    """``ready`` with one path of all those on which the very same sets meet.

    A few near copies mostly meet on all their common paths; one comparison is enough.
    """
    buckets = ready.groupBy("path", "members").agg(F.bit_xor(F.xxhash64("set_id")).alias("who"))
    used = buckets.groupBy("members", "who").agg(F.min("path").alias("path")).select("path")
    return staged(ready.join(used, "path", "left_semi"), "distinct-buckets")


def _bodies(rows: dict) -> dict:
    sets = [shingle_set(text, WORDS) for text in rows["text"]]
    same = [k for k, shingles in enumerate(sets) if _id(shingles) == rows["set_id"][k]]
    return {"set_id": [rows["set_id"][k] for k in same], "copies": [rows["copies"][k] for k in same], "shingles": [_short(sets[k]).tobytes() for k in same]}


def _short(shingles: np.ndarray) -> np.ndarray:
    """Half of each hash, which is enough to compare two texts, in half the bytes."""
    return np.unique((shingles >> np.uint64(32)).astype(np.uint32))


def _split(rows: dict) -> dict:
    """One more shingle for every path of a set and every run: that with the least hash."""
    out: dict[str, list] = {"set_id": [], "sketch": [], "path": []}
    for set_id, sketch, paths, runs, body in zip(*rows.values(), strict=True):
        shingles = np.frombuffer(body, dtype=np.uint32).astype(np.uint64)
        begins = np.array(paths, dtype=np.int64).view(np.uint64)
        for run in range(runs):
            for seed in mix(begins, 7 + run):
                least = mix(shingles ^ seed, 3).min()
                out["set_id"].append(set_id)
                out["sketch"].append(sketch)
                out["path"].append(int(mix(np.array([least ^ seed]), 4).view(np.int64)[0]))
    return out


def _links(rows: pd.DataFrame) -> pd.DataFrame:
    found = [part for (path, low, high), bucket in rows.groupby(["path", "low", "high"], sort=False) if len(bucket) > 1 for part in _in_bucket(path, low, high, bucket)]
    return pd.DataFrame(found, columns=["set_id", "least", "links"])


def _in_bucket(path: int, low: int, high: int, bucket: pd.DataFrame) -> Iterator[tuple[int, int, int]]:
    """Compares all sets of a bucket, or of two of its blocks."""
    ids, copies, block = bucket["set_id"].to_numpy(), bucket["copies"].to_numpy(), bucket["block"].to_numpy()
    bodies = [np.frombuffer(body, dtype=np.uint32) for body in bucket["shingles"]]
    sizes = np.array([len(body) for body in bodies])
    linked = _common(bodies).astype(np.float64) * (1 + SIMILARITY) >= SIMILARITY * (sizes[:, None] + sizes) - 1e-6
    linked &= (ids[:, None] != ids) & ((block[:, None] != block) | (low == high))
    if not linked.any():
        return
    # a pair that also meets on a smaller path is counted there
    earlier = _common([np.unique(np.array([p for p in paths if p < path], dtype=np.int64)) for paths in bucket["paths"]])
    links = (linked & (earlier == 0)) @ copies
    least = ids.copy()
    while True:
        lower = np.minimum(least, np.where(linked, least, np.iinfo(np.int64).max).min(axis=1))
        if (lower == least).all():
            break
        least = lower
    for k in np.flatnonzero(linked.any(axis=1)):
        yield int(ids[k]), int(least[k]), int(links[k])


def _common(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements each two sets have in common."""
    owner = np.repeat(np.arange(len(sets)), [len(some) for some in sets])
    _, element, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times > 1
    column = np.cumsum(shared) - 1
    keep = shared[element]
    owner, element = owner[keep], column[element[keep]]
    total = np.zeros((len(sets), len(sets)), dtype=np.float32)
    order = np.argsort(element, kind="stable")
    owner, element = owner[order], element[order]
    for first in range(0, int(shared.sum()), 4096):
        a, b = np.searchsorted(element, [first, first + 4096])
        table = np.zeros((len(sets), 4096), dtype=np.float32)
        table[owner[a:b], element[a:b] - first] = 1
        total += table @ table.T
    return total


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class and the number of links of every document."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
