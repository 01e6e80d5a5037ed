"""Owner and reader jobs of the tamper-evident key/value store.

The owner loads its records into the hashed store, builds the Merkle tree over the values
in insertion order and publishes store, leaf positions, tree and root. The root
is kept by the owner (outside the store). Writers then change the store; readers fetch
digests and check them against the kept root with proofs derived from the published tree.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logscope.operators import merkle as M
from logscope.operators import store as S
from logscope.operators.joins import lookup_join
from logscope.operators.numbering import dense_index
from logscope.session import new_output_dir, read_table


def owner_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "owner_records")


def owner_leaves(records: DataFrame) -> DataFrame:
    """The leaves of the owner's tree, in insertion order; fails on rows that no store accepts."""
    S.check_owner_rows(records, "rec_key", "rec_value")
    return _leaves(records)


def _leaves(records: DataFrame) -> DataFrame:
    return M.merkle_leaves(records, "rec_key", "rec_value", [F.col("rec_seq"), F.col("rec_key")])


# Schemas of the published tables; an empty owner table still publishes readable tables.
PUBLISHED_SCHEMAS = {
    "store": "key string, value_hash string",
    "leaves": "key string, idx bigint, hash string",
    "tree": "idx bigint, hash string, level int",
    "root": "root string, n_leaves bigint, top_level int",
}


@dataclass
class Published:
    """Paths of one publication, the root the owner keeps, and the tree built for it."""

    path: str
    root: str | None
    n_leaves: int
    top_level: int
    tree: M.MerkleTree | None = None

    def table(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.schema(PUBLISHED_SCHEMAS[name]).parquet(f"{self.path}/{name}")


def publish_tree(tree: M.MerkleTree, path: str) -> Published:
    """Writes leaves, the tree (partitioned by level) and the unhashed root table.

    Proofs are not stored: a reader derives the proofs of the leaves it asks about from the
    tree table (``merkle.proofs_for``), which costs the requests times the tree height
    instead of a stored proof for every leaf.
    """
    spark = tree.leaves.sparkSession
    tree.leaves.select("key", "idx", "hash").write.mode("errorifexists").parquet(f"{path}/leaves")
    # Rebalancing on the level splits the large bottom levels over many tasks and packs the
    # small upper levels into few files.
    nodes = tree.nodes().hint("rebalance", "level")
    nodes.write.mode("errorifexists").partitionBy("level").parquet(f"{path}/tree")
    tree.root().write.mode("errorifexists").parquet(f"{path}/root")
    rows = spark.read.schema(PUBLISHED_SCHEMAS["root"]).parquet(f"{path}/root").collect()
    return Published(path, rows[0]["root"] if rows else None, tree.n_leaves, tree.top_level, tree)


def publish_owner_data(spark: SparkSession, records: DataFrame, path: str) -> Published:
    """Owner side: checks and loads the hashed store, then builds and publishes the tree."""
    S.load_hashed(records, "rec_key", "rec_value", f"{path}/store")
    # loading the store has checked the records
    return publish_tree(M.build_tree(_leaves(records)), path)


# --- owner side ---------------------------------------------------------------------------


def load_hashed_store(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    path = out or new_output_dir(spark, "store")
    return S.load_hashed(owner_records(spark, data_dir), "rec_key", "rec_value", path)


def merkle_leaves(spark: SparkSession, data_dir: str) -> DataFrame:
    return owner_leaves(owner_records(spark, data_dir))


def merkle_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.build_tree(owner_leaves(owner_records(spark, data_dir))).nodes()


def merkle_root(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.build_tree(owner_leaves(owner_records(spark, data_dir))).root()


def merkle_proofs_all(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.build_tree(owner_leaves(owner_records(spark, data_dir))).proofs()


def owner_publish_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Publishes store, leaves, tree and root; returns the root row."""
    pub = publish_owner_data(spark, owner_records(spark, data_dir), out or new_output_dir(spark, "publication"))
    return pub.table(spark, "root")


# --- writes -------------------------------------------------------------------------------


def updated_store(spark: SparkSession, data_dir: str, base: DataFrame, out: str) -> DataFrame:
    """Applies ``store_writes`` to ``base`` and writes the result as a new snapshot."""
    writes = read_table(spark, data_dir, "store_writes")
    S.upsert_hashed(base, writes).write.mode("errorifexists").parquet(out)
    return spark.read.schema(PUBLISHED_SCHEMAS["store"]).parquet(out)


def upsert_store(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    path = out or new_output_dir(spark, "store-update")
    base = S.load_hashed(owner_records(spark, data_dir), "rec_key", "rec_value", f"{path}/v0")
    return updated_store(spark, data_dir, base, f"{path}/v1")


def republish_after_writes(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Rebuilds the tree over the updated store and publishes its new root.

    Leaf order is that of an insertion-ordered map: owner keys keep their place, and keys
    new to the owner's data follow, in the order of their earliest write.
    """
    path = out or new_output_dir(spark, "republication")
    records = owner_records(spark, data_dir)
    writes = read_table(spark, data_dir, "store_writes")
    base = S.load_hashed(records, "rec_key", "rec_value", f"{path}/store-v0")
    store = updated_store(spark, data_dir, base, f"{path}/store-v1")
    owner_order = records.select(
        F.col("rec_key").alias("key"), F.lit(0).alias("_grp"),
        F.lit(None).cast("timestamp").alias("_t"), F.col("rec_seq").alias("_seq"),
    )
    first_write = writes.groupBy(F.col("wr_key").alias("key")).agg(
        F.min(F.struct("written_at", "write_id")).alias("_first")
    )
    new_order = first_write.join(owner_order.select("key"), "key", "left_anti").select(
        "key", F.lit(1).alias("_grp"), F.col("_first.written_at").alias("_t"), F.col("_first.write_id").alias("_seq")
    )
    ordered = owner_order.unionByName(new_order).join(store, "key")
    numbered = dense_index(ordered, [F.col("_grp"), F.col("_t"), F.col("_seq"), F.col("key")])
    leaves = numbered.select("key", "idx", F.col("value_hash").alias("hash"))
    pub = publish_tree(M.build_tree(leaves), f"{path}/publication")
    return pub.table(spark, "root")


# --- reader side --------------------------------------------------------------------------


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lookup_requests").select("request_id", "req_key")


def lookup_keys(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    store = upsert_store(spark, data_dir, out)
    return S.lookup_keys(store, _requests(spark, data_dir))


def leaf_index(spark: SparkSession, data_dir: str) -> DataFrame:
    leaves = owner_leaves(owner_records(spark, data_dir))
    return M.leaf_index(leaves, _requests(spark, data_dir))


@dataclass
class ReaderView:
    """What a reader needs: the current store, the published tables and the kept root."""

    store: DataFrame
    leaves: DataFrame
    nodes: DataFrame
    root: str
    n_leaves: int
    tree: M.MerkleTree | None = None


def reader_view(spark: SparkSession, data_dir: str, out: str | None = None) -> ReaderView:
    """Publishes the owner's data, applies the writes, and opens the reader's tables."""
    path = out or new_output_dir(spark, "reader")
    pub = publish_owner_data(spark, owner_records(spark, data_dir), f"{path}/publication")
    base = pub.table(spark, "store")
    store = updated_store(spark, data_dir, base, f"{path}/store-v1")
    return ReaderView(store, pub.table(spark, "leaves"), pub.table(spark, "tree"), pub.root, pub.n_leaves, pub.tree)


def _verified(value_hash, proof, root: str | None):
    """Verification against the kept root; an empty publication has no root and verifies nothing."""
    if root is None:
        return F.lit(False)
    return M.verified(value_hash, proof, root)


def key_answers(view: ReaderView, keys: DataFrame) -> DataFrame:
    """For each distinct requested key: stored digest, leaf position and verification.

    Works on distinct keys, so every join below is keyed one-to-one and a key asked for
    by a third of the requests is verified once; proofs are derived only for the leaves
    of requested keys.
    """
    # Narrow the store and the leaves to the requested keys first: a semi join can
    # broadcast a small key set, while the left joins below could only broadcast the
    # (large) store side.
    store = view.store.join(keys, "key", "left_semi")
    leaves = view.leaves.select("key", "idx").join(keys, "key", "left_semi")
    located = keys.join(store, "key", "left").join(leaves, "key", "left")
    proofs = M.proofs_for(view.nodes, located.select("idx"), view.n_leaves)
    answers = located.join(proofs, "idx", "left")
    return answers.select(
        "key",
        "value_hash",
        F.col("idx").alias("leaf_idx"),
        _verified(F.col("value_hash"), F.col("proof"), view.root).alias("verified"),
    )


def answer_requests(view: ReaderView, requests: DataFrame) -> DataFrame:
    """One row per request: digest, leaf position, verification and status."""
    keys = requests.where(F.col("req_key").isNotNull()).select(F.col("req_key").alias("key")).distinct()
    answers = key_answers(view, keys)
    joined = lookup_join(requests, answers, "req_key", "key")
    status = (
        F.when(F.col("verified"), F.lit("verified"))
        .when(F.col("value_hash").isNotNull() & F.col("leaf_idx").isNotNull(), F.lit("modified"))
        .otherwise(F.lit("absent"))
    )
    return joined.select(
        "request_id",
        "req_key",
        "value_hash",
        "leaf_idx",
        F.coalesce(F.col("verified"), F.lit(False)).alias("verified"),
        status.alias("status"),
    )


def request_proofs(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Each request's leaf position and inclusion proof, derived from the published tree.

    For readers who verify on their own side: the proof is null when the key has no leaf,
    and empty for a one-leaf tree. Proofs are derived once per distinct requested leaf.
    """
    path = out or new_output_dir(spark, "request-proofs")
    pub = publish_owner_data(spark, owner_records(spark, data_dir), f"{path}/publication")
    requests = _requests(spark, data_dir)
    keys = requests.where(F.col("req_key").isNotNull()).select(F.col("req_key").alias("key")).distinct()
    # Proofs are attached to the leaves of requested keys before any request is joined, so
    # a key asked for by a third of the requests goes through the hot-key path of the
    # lookup join instead of one task of a join on the leaf position.
    leaves = pub.table(spark, "leaves").select("key", "idx").join(keys, "key", "left_semi")
    proofs = M.proofs_for(pub.table(spark, "tree"), leaves.select("idx"), pub.n_leaves)
    answered = lookup_join(requests, leaves.join(proofs, "idx", "left"), "req_key", "key")
    return answered.select("request_id", "req_key", F.col("idx").alias("leaf_idx"), "proof")


def verified_lookup_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    return answer_requests(reader_view(spark, data_dir, out), _requests(spark, data_dir))


def verify_proofs(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    answered = verified_lookup_job(spark, data_dir, out)
    return answered.select("request_id", "req_key", "value_hash", "verified")


def tamper_audit_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Every key of tree or store as verified, modified, missing or unexpected."""
    view = reader_view(spark, data_dir, out)
    return M.audit(view.store, view.leaves, view.tree, view.root)


# --- the same answers in SQL ------------------------------------------------------------------------
# The same answers stated in plain SQL (DuckDB dialect), used by the tests. The tree is a
# recursive query: each step hashes the pairs of one level, until one node is left.

LOAD_HASHED_STORE_SQL = "SELECT rec_key AS key, sha256(rec_value) AS value_hash FROM owner_records"

MERKLE_LEAVES_SQL = """
SELECT rec_key AS key, row_number() OVER (ORDER BY rec_seq, rec_key) - 1 AS idx, sha256(rec_value) AS hash
FROM owner_records
"""

_TREE_SQL = """
, top AS (SELECT CASE WHEN count(*) <= 1 THEN 0 ELSE CAST(ceil(log2(count(*))) AS INTEGER) END AS top_level,
                 count(*) AS n_leaves FROM leaves)
, tree AS (
  WITH RECURSIVE t(level, idx, hash) AS (
    SELECT 0, idx, hash FROM leaves
    UNION ALL
    SELECT level + 1, idx // 2,
           CASE WHEN count(*) = 2 THEN sha256(unhex(string_agg(hash, '' ORDER BY idx))) ELSE min(hash) END
    FROM t WHERE level < (SELECT top_level FROM top)
    GROUP BY level, idx // 2
  )
  SELECT * FROM t
)
"""

MERKLE_TREE_SQL = "WITH leaves AS (" + MERKLE_LEAVES_SQL + ")" + _TREE_SQL + """
SELECT CAST(level AS INTEGER) AS level, CAST(idx AS BIGINT) AS idx, hash FROM tree
"""

MERKLE_ROOT_SQL = "WITH leaves AS (" + MERKLE_LEAVES_SQL + ")" + _TREE_SQL + """
SELECT hash AS root, n_leaves, top_level FROM tree, top WHERE level = top_level
"""

_UPSERT_SQL = """
WITH base AS (SELECT rec_key AS key, sha256(rec_value) AS value_hash FROM owner_records),
winners AS (
  SELECT wr_key AS key, sha256(wr_value) AS value_hash FROM store_writes
  QUALIFY row_number() OVER (PARTITION BY wr_key ORDER BY written_at DESC, write_id DESC) = 1
),
store AS (
  SELECT coalesce(w.key, b.key) AS key, coalesce(w.value_hash, b.value_hash) AS value_hash
  FROM base b FULL OUTER JOIN winners w ON b.key = w.key
),
leaves AS (""" + MERKLE_LEAVES_SQL + ")"

UPSERT_STORE_SQL = _UPSERT_SQL + " SELECT key, value_hash FROM store"

LOOKUP_KEYS_SQL = _UPSERT_SQL + """
SELECT r.request_id, r.req_key, s.value_hash FROM lookup_requests r LEFT JOIN store s ON r.req_key = s.key
"""

LEAF_INDEX_SQL = _UPSERT_SQL + """
SELECT r.request_id, r.req_key, l.idx FROM lookup_requests r LEFT JOIN leaves l ON r.req_key = l.key
"""

# With a correct proof, folding a digest up the tree reaches the root exactly when the
# digest equals the leaf's own hash; the statements below use that equivalence.
VERIFIED_LOOKUP_SQL = _UPSERT_SQL + """
SELECT r.request_id, r.req_key, s.value_hash, l.idx AS leaf_idx,
       coalesce(s.value_hash = l.hash, false) AS verified,
       CASE WHEN s.value_hash = l.hash THEN 'verified'
            WHEN s.value_hash IS NOT NULL AND l.idx IS NOT NULL THEN 'modified'
            ELSE 'absent' END AS status
FROM lookup_requests r LEFT JOIN store s ON r.req_key = s.key LEFT JOIN leaves l ON r.req_key = l.key
"""

VERIFY_PROOFS_SQL = _UPSERT_SQL + """
SELECT r.request_id, r.req_key, s.value_hash, coalesce(s.value_hash = l.hash, false) AS verified
FROM lookup_requests r LEFT JOIN store s ON r.req_key = s.key LEFT JOIN leaves l ON r.req_key = l.key
"""

TAMPER_AUDIT_SQL = _UPSERT_SQL + """
SELECT coalesce(l.key, s.key) AS key,
       CASE WHEN l.key IS NULL THEN 'unexpected' WHEN s.key IS NULL THEN 'missing'
            WHEN s.value_hash = l.hash THEN 'verified' ELSE 'modified' END AS status
FROM leaves l FULL OUTER JOIN store s ON l.key = s.key
"""

_REPUBLISH_LEAVES_SQL = _UPSERT_SQL.replace("leaves AS (", "old_leaves AS (") + """
, first_write AS (
  SELECT wr_key AS key, written_at, write_id FROM store_writes
  QUALIFY row_number() OVER (PARTITION BY wr_key ORDER BY written_at, write_id) = 1
), ordered AS (
  SELECT rec_key AS key, 0 AS grp, CAST(NULL AS TIMESTAMPTZ) AS t, rec_seq AS seq FROM owner_records
  UNION ALL
  SELECT f.key, 1, f.written_at, f.write_id FROM first_write f
  WHERE f.key NOT IN (SELECT rec_key FROM owner_records)
), leaves AS (
  SELECT o.key, row_number() OVER (ORDER BY grp, t NULLS FIRST, seq, o.key) - 1 AS idx, s.value_hash AS hash
  FROM ordered o JOIN store s ON o.key = s.key
)
"""

REPUBLISH_AFTER_WRITES_SQL = _REPUBLISH_LEAVES_SQL + _TREE_SQL + """
SELECT hash AS root, n_leaves, top_level FROM tree, top WHERE level = top_level
"""
