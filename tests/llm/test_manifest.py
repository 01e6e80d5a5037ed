"""The dataset manifest against trees built with plain Python."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from logscope.llm import manifest as M

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, tree string, idx long, hash string, root string"


def digest(*values: str) -> str:
    return hashlib.sha256("".join(values).encode()).hexdigest()


def leaf_of(doc_id, source, lang, n_chars, text) -> str:
    return digest(*("-" if value is None else f"{len(str(value).encode())}:{value}" for value in (doc_id, source, lang, n_chars, text)))


def tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root, and each leaf's siblings from the leaf up."""
    siblings: list[list[str]] = [[] for _ in nodes]
    below = [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        runs = range(0, len(nodes), 3)
        for start in runs:
            for k in range(start, min(start + 3, len(nodes))):
                for leaf in below[k]:
                    siblings[leaf] += [node for j, node in enumerate(nodes[start : start + 3], start) if j != k]
        below = [sum(below[start : start + 3], []) for start in runs]
        nodes = [digest(*nodes[start : start + 3]) for start in runs]
    return nodes[0], siblings


def expected(rows: list[tuple]) -> list[tuple]:
    sources = sorted({row[1] for row in rows}, key=lambda source: (source is not None, (source or "").encode()))
    trees = {}
    for source in sources:
        some = sorted(((row[0] is not None, row[0] or 0, leaf_of(*row[:5])) for row in rows if row[1] == source))
        trees[source] = (some, *tree([leaf for _, _, leaf in some]))
    root, upper = tree([trees[source][1] for source in sources])
    return sorted(
        (str(doc_id if known else None), leaf, trees[source][1], root, digest(*own, *upper[k]))
        for k, source in enumerate(sources) for (known, doc_id, leaf), own in zip(trees[source][0], trees[source][2], strict=True)
    )


@pytest.mark.parametrize("levels", [1, 2, 5])
def test_manifest_matches_brute_force(spark, monkeypatch, levels):
    monkeypatch.setattr(M, "LEVELS", levels)
    sizes = {"hot": 100, None: 4, "": 1, "é": 2, "z": 10, "Z": 27, "b": 28}
    rows = [(7 * k % 101, source, "en" if k % 3 else None, k, f"text {k}\n" * (k % 4) or None) for source, size in sizes.items() for k in range(size)]
    rows += [(5, "hot", "en", 1, "again"), (5, "hot", "en", 1, "again"), (None, "z", None, None, "Ü" * 30_000)]
    docs = spark.createDataFrame([(*row, "t", 1, "h", "r") for row in rows], SCHEMA)
    found = M.dataset_manifest(docs, keep=["text"])
    got = found.select(F.col("doc_id").cast("string"), "leaf", "subroot", "root", M.siblings_hash(F.col("proof")).alias("proof")).collect()
    assert sorted((str(row[0]), *row[1:]) for row in got) == expected(rows)
    assert found.where(M.folded(F.col("leaf"), F.col("proof")) != F.col("root")).isEmpty()
    assert found.where(M.folded(F.sha2("leaf", 256), F.col("proof")) == F.col("root")).isEmpty()
    assert "Python" not in found._jdf.queryExecution().toString()


@pytest.mark.parametrize("count", [0, 1])
def test_hardly_any_documents(spark, count):
    docs = spark.createDataFrame([(1, None, None, None, None, None, None, None, None)] * count, SCHEMA)
    found = M.dataset_manifest(docs).collect()
    assert len(found) == count
    assert all(row.leaf == row.subroot == row.root == leaf_of(1, None, None, None, None) and row.proof == [] for row in found)
