"""Tree updates, proofs of absence and shared proofs against trees rebuilt in plain Python or SQL."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from logscope.functions.hashing import pair_digest, text_digest
from logscope.operators import merkle as M
from logscope.operators.tree_updates import update_tree
from logscope.plans import integrity, proofs
from tests.compare import assert_same_rows


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def python_tree(hashes: list[str]) -> dict[tuple[int, int], str]:
    nodes, level = dict(), 0
    while hashes:
        nodes |= {(level, k): node for k, node in enumerate(hashes)}
        if len(hashes) == 1:
            break
        hashes = [hashlib.sha256(bytes.fromhex("".join(hashes[k : k + 2]))).hexdigest() if k + 1 < len(hashes) else hashes[k] for k in range(0, len(hashes), 2)]
        level += 1
    return nodes


@pytest.mark.parametrize("n_old,n_new,edits", [(0, 3, 0), (1, 1, 1), (1, 2, 0), (4, 5, 0), (5, 5, 2), (8, 9, 1), (16, 70, 3), (70, 71, 1), (33, 33, 0)])
def test_updated_tree_equals_a_new_one(spark, n_old, n_new, edits):
    rng = random.Random(n_new)
    old = [sha(f"old {k}") for k in range(n_old)]
    new = old + [sha(f"new {k}") for k in range(n_old, n_new)]
    for k in rng.sample(range(n_old), edits):
        new[k] = sha(f"changed {k}")
    leaves = spark.createDataFrame([(f"k{k}", k, h) for k, h in enumerate(old)], "key string, idx long, hash string")
    rows = [(f"k{k}", k, old[k] if k < n_old else None, h) for k, h in enumerate(new) if k >= n_old or old[k] != h]
    changed = spark.createDataFrame(rows, "key string, idx long, old_hash string, new_hash string")
    tree, changes = update_tree(M.build_tree(leaves, block_bits=2), changed, n_new)
    before, after = python_tree(old), python_tree(new)
    assert_same_rows(tree.nodes(), [(level, k, node) for (level, k), node in after.items()])
    assert_same_rows(changes, [(*place, before.get(place), node) for place, node in after.items() if before.get(place) != node])
    assert [row.root for row in tree.root().collect()] == [after[max(after)]]


def test_tree_update_leads_to_the_republished_root(spark, sf_dir, tmp_path):
    changes = proofs.tree_update_job(spark, sf_dir, str(tmp_path / "out"))
    old = integrity.merkle_tree(spark, sf_dir)
    kept = old.join(changes.select("level", "idx"), ["level", "idx"], "left_anti").select("level", "idx", "hash")
    updated = kept.unionByName(changes.select("level", "idx", F.col("new_hash").alias("hash")))
    written = spark.read.parquet(str(tmp_path / "out/publication/tree")).select("level", "idx", "hash")
    assert updated.exceptAll(written).isEmpty() and written.exceptAll(updated).isEmpty()
    root = integrity.republish_after_writes(spark, sf_dir).first()["root"]
    assert changes.orderBy(F.desc("level")).first()["new_hash"] == root == spark.read.parquet(str(tmp_path / "out/publication/root")).first()["root"]


def test_every_absent_key_has_two_neighbours_without_room_between(spark, small_dir):
    found = proofs.absence_proof_job(spark, small_dir).cache()
    records = spark.read.parquet(f"{small_dir}/owner_records.parquet")
    requests = spark.read.parquet(f"{small_dir}/lookup_requests.parquet").where("req_key IS NOT NULL")
    values = {row.rec_key: row.rec_value for row in records.collect()}
    keys = sorted(values, key=str.encode)
    place = {key: k for k, key in enumerate(keys)}
    asked = {row.request_id: row.req_key for row in requests.collect() if row.req_key not in values}
    rows = found.collect()
    assert {row.request_id: row.req_key for row in rows} == asked and len(rows) == len(asked) > 0
    for row in rows:
        below = sum(key.encode() < row.req_key.encode() for key in keys)
        before, after = (keys[below - 1] if below else None), (keys[below] if below < len(keys) else None)
        assert (row.before_key, row.after_key) == (before, after)
        assert (row.before_idx, row.after_idx) == (place.get(before), place.get(after))
        assert row.before_value_hash == (before and sha(values[before])) and row.after_value_hash == (after and sha(values[after]))
    for side in ("before", "after"):
        leaf = pair_digest(text_digest(F.col(f"{side}_key")), F.col(f"{side}_value_hash"))
        some = found.where(f"{side}_key IS NOT NULL")
        assert some.where(M.fold_proof(leaf, F.col(f"{side}_proof")) != F.col("root")).isEmpty()


def test_shared_proofs_hold_each_needed_node_once(spark, small_dir):
    nodes = {(row.level, row.idx): row.hash for row in integrity.merkle_tree(spark, small_dir).collect()}
    top = max(level for level, _ in nodes)
    leaves = {row.key: row.idx for row in integrity.merkle_leaves(spark, small_dir).collect()}
    expected = []
    asked: dict[str, set] = {}
    for row in spark.read.parquet(f"{small_dir}/lookup_requests.parquet").collect():
        if row.req_key in leaves:
            asked.setdefault(row.reader, set()).add(leaves[row.req_key])
    for reader, covered in asked.items():
        for level in range(top):
            expected += [(reader, level, k ^ 1, nodes[level, k ^ 1]) for k in covered if k ^ 1 not in covered and (level, k ^ 1) in nodes]
            covered = {k >> 1 for k in covered}
    assert_same_rows(proofs.shared_proof_job(spark, small_dir), expected, ["reader", "level", "idx", "hash"])
    assert len(expected) > 100


def test_shared_proofs_do_not_depend_on_what_is_broadcast(spark):
    leaves = spark.createDataFrame([(f"k{k}", k, sha(str(k))) for k in range(21)], "key string, idx long, hash string")
    tree = M.build_tree(leaves, block_bits=2)
    # made-up readers: one asks for everything, one repeats itself
    asked = spark.createDataFrame([("all", k) for k in range(21)] + [("a", 3), ("a", 3), ("a", 20), ("b", 0)], "reader string, idx long")
    results = [sorted(map(tuple, M.shared_proofs(tree.nodes(), asked, 21, "reader", nodes).collect())) for nodes in (0, 5, 1 << 17)]
    assert results[0] == results[1] == results[2]
    assert {row[0] for row in results[0]} == {"a", "b"} and len(results[0]) == len(set(results[0]))
