"""Hashed store and Merkle tree: test vectors, proofs, tampering, and input checks."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from logscope.operators import merkle as M
from logscope.operators import store as S
from logscope.operators.numbering import dense_index

# Pairs made up for the tests, k1..k5 -> "value 1".."value 5", and the hash tree over them.
VECTORS = {
    (0, 0): "65da867639080176b5998c77219e2745474aa518a04268522467322f06fbd9d9",
    (0, 1): "e0a44d3c544c8895dacc7c32952766ee4db44122af955826e45c9486639ef5e4",
    (0, 2): "5e2d78eb5107622b5441f53ac317fe431cebbfc2a04036c4ed820e11d54d6d1c",
    (0, 3): "085a57ddb929d1a2853aad31940d6e718918762b8db43f299e86fe732d13d6b9",
    (0, 4): "3db104a9dc47163e43226d0b25c4cabf082d1813a80d4d217b75a9c2b1e49ae8",
    (1, 0): "b29136d230440e8234016ed7d4371b0b398db3e675069e3c57c006df9fa084ee",
    (1, 1): "a9df9e65bacff6bb053a955a6cebc16731cd19aa21a9c590c91f97ead0a06b13",
    (1, 2): "3db104a9dc47163e43226d0b25c4cabf082d1813a80d4d217b75a9c2b1e49ae8",
    (2, 0): "abb31aab66ca11a01c99d313c96a5324293849812229dae9fb31e2339091c301",
    (2, 1): "3db104a9dc47163e43226d0b25c4cabf082d1813a80d4d217b75a9c2b1e49ae8",
    (3, 0): "ed7c43c607ce696c4a85d2491116cbc261c1147f7cb7b2ee41c012bcac44e5a5",
}


def owner_pairs(spark, n=5, value=lambda i: f"value {i}"):
    return spark.createDataFrame([(f"k{i}", value(i), i) for i in range(1, n + 1)], "k string, v string, s bigint")


def python_levels(values):
    level = [hashlib.sha256(v.encode()).hexdigest() for v in values]
    levels = [level]
    while len(level) > 1:
        level = [
            hashlib.sha256(bytes.fromhex(level[i] + level[i + 1])).hexdigest() if i + 1 < len(level) else level[i]
            for i in range(0, len(level), 2)
        ]
        levels.append(level)
    return levels


def build(df, bits=M.BLOCK_BITS):
    leaves = M.merkle_leaves(df, "k", "v", [F.col("s"), F.col("k")])
    return M.build_tree(leaves, block_bits=bits)


@pytest.mark.parametrize("bits", [1, 2, 10])
def test_vectors(spark, bits):
    tree = build(owner_pairs(spark), bits)
    assert {(r.level, r.idx): r.hash for r in tree.nodes().collect()} == VECTORS
    root = tree.root().collect()[0]
    assert (root.root, root.n_leaves, root.top_level) == (VECTORS[(3, 0)], 5, 3)
    proofs = {r.idx: [(s.level, s.side, s.hash) for s in r.proof] for r in tree.proofs().collect()}
    assert proofs[0] == [(0, "right", VECTORS[(0, 1)]), (1, "right", VECTORS[(1, 1)]), (2, "right", VECTORS[(2, 1)])]
    assert proofs[4] == [(2, "left", VECTORS[(2, 0)])]


@pytest.mark.parametrize("n", [1, 2, 3, 8, 37, 1025])
def test_tree_matches_brute_force(spark, n):
    # Repeated values under different keys must still give distinct leaves.
    df = owner_pairs(spark, n, lambda i: f"val{i % 7}")
    levels = python_levels([f"val{i % 7}" for i in range(1, n + 1)])
    for bits in (2, 3):
        tree = build(df, bits)
        want = {(lv, i): h for lv, level in enumerate(levels) for i, h in enumerate(level)}
        assert {(r.level, r.idx): r.hash for r in tree.nodes().collect()} == want
        leaves = tree.leaves.join(tree.proofs(), "idx")
        ok = leaves.select(M.verified(F.col("hash"), F.col("proof"), levels[-1][0]).alias("ok"))
        assert ok.where(~F.col("ok")).count() == 0
        if n == 1:
            assert [len(r.proof) for r in tree.proofs().collect()] == [0]


def test_empty_table_has_no_root(spark):
    tree = build(spark.createDataFrame([], "k string, v string, s bigint"))
    assert tree.root().count() == 0 and tree.nodes().count() == 0


def test_dense_index_on_filtered_table(spark):
    df = spark.range(0, 5000).withColumn("k", F.col("id").cast("string")).where(F.col("id") % 3 == 0)
    numbered = dense_index(df, [F.col("id")], partitions=7)
    got = sorted((r.id, r.idx) for r in numbered.collect())
    assert got == [(v, i) for i, v in enumerate(range(0, 5000, 3))]


def test_tampering_flags_exactly_the_changed_key(spark):
    owner = owner_pairs(spark)
    tree = build(owner)
    root = tree.root().collect()[0].root
    store = S.hashed(owner, "k", "v")
    writes = spark.createDataFrame(
        [(1, "k1", "v11", "2022-04-01 00:00:00"), (2, "k3", "value 3", "2022-04-01 00:00:00"),
         (3, "new", "x", "2022-04-02 00:00:00")],
        "write_id bigint, wr_key string, wr_value string, written_at string",
    ).withColumn("written_at", F.to_timestamp("written_at"))
    updated = S.upsert_hashed(store, writes)
    status = {r.key: r.status for r in M.audit(updated, tree.leaves, tree, root).collect()}
    assert status == {"k1": "modified", "k2": "verified", "k3": "verified", "k4": "verified",
                      "k5": "verified", "new": "unexpected"}
    without_k2 = updated.where(F.col("key") != "k2")
    assert {r.key: r.status for r in M.audit(without_k2, tree.leaves, tree, root).collect()}["k2"] == "missing"


@pytest.mark.parametrize(("n", "block_bits"), [(1, 2), (2, 1), (11, 1), (37, 2), (64, 3), (65, 10)])
def test_digests_fold_to_the_root_only_at_their_own_leaf(spark, n, block_bits):
    owner = spark.range(n).select(F.col("id").alias("seq"), F.concat(F.lit("key"), "id").alias("k"), F.concat(F.lit("value"), "id").alias("v"))
    tree = M.build_tree(M.merkle_leaves(owner, "k", "v", [F.col("seq")]), block_bits=block_bits)
    root = tree.root().first().root
    leaves = tree.leaves.select("idx", "hash")
    shifted = leaves.select(((F.col("idx") + 1) % n).alias("idx"), "hash")
    nowhere = leaves.select(F.lit(None).cast("long").alias("idx"), "hash")
    right = tree.verify(leaves, "hash", root)
    assert right.where("verified").count() == n == right.count()
    assert tree.verify(shifted, "hash", root).where("verified").count() == (n if n == 1 else 0)
    assert tree.verify(nowhere, "hash", root).where("NOT verified").count() == n


def test_rewriting_a_value_and_its_leaf_is_noticed(spark):
    owner = owner_pairs(spark)
    tree = build(owner)
    forged = F.when(F.col("key") == "k2", F.sha2(F.lit("forged"), 256))
    store = S.hashed(owner, "k", "v").withColumn("value_hash", F.coalesce(forged, "value_hash"))
    leaves = tree.leaves.withColumn("hash", F.coalesce(forged, "hash"))
    status = {r.key: r.status for r in M.audit(store, leaves, tree, tree.root().first().root).collect()}
    assert status == {"k1": "verified", "k2": "modified", "k3": "verified", "k4": "verified", "k5": "verified"}


def test_last_write_wins_and_duplicates_count_once(spark):
    store = spark.createDataFrame([("a", "h")], "key string, value_hash string")
    writes = spark.createDataFrame(
        [(1, "a", "one", "2022-04-01 00:00:00"), (2, "a", "two", "2022-04-01 00:00:00"),
         (2, "a", "two", "2022-04-01 00:00:00"), (3, "a", "old", "2022-03-01 00:00:00"),
         (4, "A", "case", "2022-03-01 00:00:00")],
        "write_id bigint, wr_key string, wr_value string, written_at string",
    ).withColumn("written_at", F.to_timestamp("written_at"))
    got = {r.key: r.value_hash for r in S.upsert_hashed(store, writes).collect()}
    assert got == {"a": hashlib.sha256(b"two").hexdigest(), "A": hashlib.sha256(b"case").hexdigest()}


@pytest.mark.parametrize(
    "rows",
    [
        [("a", "1"), ("a", "2")],
        [("a", None)],
        [(None, "x")],
    ],
)
def test_load_rejects_bad_owner_data(spark, tmp_path, rows):
    df = spark.createDataFrame(rows, "k string, v string")
    target = str(tmp_path / "store")
    with pytest.raises(S.StoreInputError):
        S.load_hashed(df, "k", "v", target)
    assert not (tmp_path / "store").exists()


def test_verify_is_false_on_nulls(spark):
    df = spark.createDataFrame([(None, [])], "h string, proof array<struct<level:int,side:string,hash:string>>")
    assert df.select(M.verified(F.col("h"), F.col("proof"), "x").alias("ok")).collect()[0].ok is False
    with pytest.raises(ValueError):
        M.verified(F.col("h"), F.col("proof"), None)


@pytest.mark.parametrize("n", [1, 2, 5, 37, 1025])
@pytest.mark.parametrize("broadcast_nodes", [0, 4, 1 << 17])
def test_proofs_from_published_tree_equal_block_proofs(spark, n, broadcast_nodes):
    tree = build(owner_pairs(spark, n, lambda i: f"val{i % 5}"), bits=3)
    wanted = spark.createDataFrame([(i,) for i in range(0, n, max(1, n // 9))] + [(0,), (None,)], "idx bigint")
    got = {r.idx: r.proof for r in M.proofs_for(tree.nodes(), wanted, n, broadcast_nodes).collect()}
    blocks = {r.idx: r.proof for r in tree.proofs().collect()}
    assert got.keys() == {i for i in range(0, n, max(1, n // 9))}
    assert all(got[i] == blocks[i] for i in got)


def test_request_proofs_fold_to_the_root(spark, sf_dir):
    from logscope.plans import integrity

    proofs = integrity.request_proofs(spark, sf_dir)
    root = integrity.merkle_root(spark, sf_dir).collect()[0].root
    leaves = integrity.merkle_leaves(spark, sf_dir).select(F.col("key").alias("req_key"), "hash")
    checked = proofs.join(leaves, "req_key", "left").select(
        "req_key", "leaf_idx", "proof", M.verified(F.col("hash"), F.col("proof"), root).alias("ok")
    )
    rows = checked.collect()
    assert len(rows) == integrity._requests(spark, sf_dir).count()
    assert all(r.ok for r in rows if r.leaf_idx is not None)
    assert all(r.proof is None for r in rows if r.leaf_idx is None)


def python_proof(levels, idx):
    steps = []
    for lv, level in enumerate(levels[:-1]):
        if idx % 2 == 0 and idx + 1 < len(level):
            steps.append((lv, "right", level[idx + 1]))
        elif idx % 2 == 1:
            steps.append((lv, "left", level[idx - 1]))
        idx //= 2
    return steps


def test_request_proofs_with_a_hot_key_match_brute_force(spark, tmp_path):
    # Made-up owner records and requests: k5 gets most of the requests, one key has no
    # leaf, one request has no key, and k1..k10 are each asked for once more.
    n = 37
    data = str(tmp_path / "tables")
    spark.createDataFrame([(i, f"k{i + 1}", f"val{i % 7}") for i in range(n)],
                          "rec_seq bigint, rec_key string, rec_value string") \
        .write.parquet(f"{data}/owner_records.parquet")
    keys = ["k5"] * 40 + [f"k{i}" for i in range(1, 11)] + ["absent", None]
    spark.createDataFrame([(i, k, None, "r") for i, k in enumerate(keys)],
                          "request_id bigint, req_key string, requested_at timestamp, reader string") \
        .write.parquet(f"{data}/lookup_requests.parquet")
    from logscope.plans import integrity

    levels = python_levels([f"val{i % 7}" for i in range(n)])
    rows = integrity.request_proofs(spark, data, str(tmp_path / "out")).collect()
    assert sorted(r.request_id for r in rows) == list(range(len(keys)))
    for r in rows:
        if r.req_key is None or r.req_key == "absent":
            assert r.leaf_idx is None and r.proof is None
        else:
            idx = int(r.req_key[1:]) - 1
            assert r.leaf_idx == idx
            assert [(s.level, s.side, s.hash) for s in r.proof] == python_proof(levels, idx)


def test_proofs_leave_their_block_after_the_steps_above_it_are_joined(spark):
    leaves = spark.range(16).selectExpr("string(id) AS key", "id AS idx", "sha2(string(id), 256) AS hash")
    plan = M.build_tree(leaves, block_bits=2).proofs()._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate") < plan.index("Join")
