"""Jobs on the published tree: updates after writes, proofs of absence, and one proof for many keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logscope.functions.hashing import pair_digest, text_digest
from logscope.operators import merkle as M
from logscope.operators import store as S
from logscope.operators.joins import lookup_join, requested
from logscope.operators.numbering import dense_index
from logscope.operators.tree_updates import CHANGES, update_tree
from logscope.plans.integrity import owner_leaves, owner_records, publish_tree
from logscope.session import new_output_dir, read_table, staged


def tree_update_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Applies all writes to the owner's tree and lists the nodes that changed.

    Writes the updated tree with its root, and the changes, which bring any copy of the old tree up to
    date. Owner keys keep their leaves; new keys follow in the order of their first writes.
    """
    path = out or new_output_dir(spark, "tree-update")
    tree = M.build_tree(staged(owner_leaves(owner_records(spark, data_dir)), "leaves"))
    writes = read_table(spark, data_dir, "store_writes")
    order = F.struct("written_at", "write_id")
    written = writes.groupBy(F.col("wr_key").alias("key")).agg(F.max_by(text_digest(F.col("wr_value")), order).alias("new_hash"), F.min(order).alias("first"))
    # leaves of written keys only: few of them are broadcast, and the leaves are scanned
    old = tree.leaves.join(written.select("key"), "key", "left_semi").select("key", "idx", F.col("hash").alias("old_hash"))
    compared = staged(written.join(old, "key", "left"), "written-keys")
    added = dense_index(compared.where("idx IS NULL").select("key", "first", "new_hash"), [F.col("first"), F.col("key")], out="nth")
    changed = compared.where("old_hash != new_hash").select("key", "idx", "old_hash", "new_hash").unionByName(
        added.select("key", (F.col("nth") + tree.n_leaves).alias("idx"), F.lit(None).cast("string").alias("old_hash"), "new_hash")
    )
    updated, changes = update_tree(tree, staged(changed, "changed-leaves"), tree.n_leaves + compared.where("idx IS NULL").count())
    publish_tree(updated, f"{path}/publication")
    changes.write.mode("errorifexists").parquet(f"{path}/changes")
    return spark.read.schema(CHANGES).parquet(f"{path}/changes")


def absence_proof_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """For each request whose key does not exist, the two neighbouring leaves that leave no room for it.

    The tree is in key order, and a leaf's hash covers its key. So two leaves next to each other, one
    below the requested key and one above, prove that nothing lies between them.
    """
    path = out or new_output_dir(spark, "absence-proofs")
    records = owner_records(spark, data_dir)
    S.check_owner_rows(records, "rec_key", "rec_value")
    hashed = records.select(F.col("rec_key").alias("key"), text_digest(F.col("rec_value")).alias("value_hash"))
    leaf = pair_digest(text_digest(F.col("key")), F.col("value_hash"))
    leaves = staged(dense_index(hashed.withColumn("hash", leaf), [F.col("key")]), "ordered-leaves")
    pub = publish_tree(M.build_tree(leaves.select("key", "idx", "hash")), path)

    requests = read_table(spark, data_dir, "lookup_requests").where("req_key IS NOT NULL").select("request_id", "req_key")
    absent = staged(requests.select(F.col("req_key").alias("key")).distinct().join(leaves.select("key"), "key", "left_anti"), "absent-keys")
    # the number of leaves below a key is its place among all keys less its place among absent ones
    among_all = dense_index(leaves.select("key", F.lit(False).alias("absent")).unionAll(absent.select("key", F.lit(True))), [F.col("key")], out="place")
    among_absent = dense_index(absent, [F.col("key")], out="nth")
    after_idx = (F.col("place") - F.col("nth")).alias("after_idx")
    gaps = staged(among_all.where("absent").select("key", "place").join(among_absent, "key").select("key", after_idx), "gaps")

    sides = gaps.select(F.explode(F.array(F.col("after_idx") - 1, F.col("after_idx"))).alias("idx")).distinct()
    proofs = M.proofs_for(pub.table(spark, "tree"), sides.where(F.col("idx").between(0, pub.n_leaves - 1)), pub.n_leaves)
    proved = staged(leaves.drop("hash").join(proofs, "idx"), "neighbours")
    answers = gaps.withColumn("before_idx", F.col("after_idx") - 1)
    for side in ("before", "after"):
        neighbour = proved.select(F.col("idx").alias("_idx"), *(F.col(name).alias(f"{side}_{name}") for name in ("key", "value_hash", "proof")))
        answers = answers.join(neighbour, F.col(f"{side}_idx") == F.col("_idx"), "left").drop("_idx")
    found = lookup_join(requests, answers, "req_key", "key").where("before_key IS NOT NULL OR after_key IS NOT NULL")
    columns = [
        (F.when(F.col(f"{side}_key").isNotNull(), F.col(f"{side}_{name}")) if name == "idx" else F.col(f"{side}_{name}")).alias(f"{side}_{name}")
        for side in ("before", "after") for name in ("idx", "key", "value_hash", "proof")
    ]
    return found.select("request_id", "req_key", *columns, F.lit(pub.root).cast("string").alias("root"))


def shared_proof_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """For each reader, the tree nodes that lead from all leaves they asked for to the root, each once."""
    path = out or new_output_dir(spark, "shared-proofs")
    pub = publish_tree(M.build_tree(owner_leaves(owner_records(spark, data_dir))), path)
    asked = read_table(spark, data_dir, "lookup_requests").where("req_key IS NOT NULL").select("reader", "req_key").distinct()
    leaves = requested(pub.table(spark, "leaves").select("key", "idx"), "key", asked, "req_key")
    found = lookup_join(asked, leaves, "req_key", "key").where("idx IS NOT NULL").select("reader", "idx")
    return M.shared_proofs(pub.table(spark, "tree"), found, pub.n_leaves, "reader")
