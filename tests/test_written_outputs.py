"""Jobs that write files: delimited exports, proofs of every leaf, and totals in key order."""

from __future__ import annotations

from pyspark.sql import functions as F
from logscope.operators import merkle as M
from logscope.plans import integrity, logs


def test_every_leaf_has_a_proof_that_leads_to_the_root(spark, small_dir):
    proofs = integrity.merkle_proofs_all(spark, small_dir)
    leaves = integrity.merkle_leaves(spark, small_dir)
    root = integrity.merkle_root(spark, small_dir).first()["root"]
    proved = leaves.join(proofs, "idx").where(M.fold_proof(F.col("hash"), F.col("proof")) == root)
    assert proved.count() == proofs.count() == leaves.count() > 0


def test_totals_are_written_in_client_order(spark, small_dir, tmp_path):
    path = tmp_path / "totals"
    logs.write_totals_job(spark, small_dir, str(path))
    keys = [line.split("\t")[0] for part in sorted(path.glob("part-*")) for line in part.read_text().splitlines()]
    assert keys == sorted(keys, key=str.encode) and len(keys) == len(set(keys)) > 1
