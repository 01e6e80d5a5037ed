"""The main jobs on the copy of the tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from logscope.plans import integrity, text


@pytest.fixture(scope="module")
def odd_dir():
    root = os.environ.get("TEST_DATA_DIR")
    path = os.path.join(root or "", "odd")
    if not root or not os.path.isdir(path):
        pytest.skip("no odd tables next to the scale folders")
    return path


@pytest.fixture(scope="module")
def odd_duck(odd_dir):
    duckdb = pytest.importorskip("duckdb")
    from tests.conftest import TABLES

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{odd_dir}/{name}.parquet')")
    yield con
    con.close()


def test_request_proofs_fold_to_the_root_on_odd_rows(spark, odd_dir):
    from pyspark.sql import functions as F

    from logscope.operators import merkle as M

    proofs = integrity.request_proofs(spark, odd_dir)
    root = integrity.merkle_root(spark, odd_dir).collect()[0].root
    leaves = integrity.merkle_leaves(spark, odd_dir).select(F.col("key").alias("req_key"), "hash")
    assert leaves.groupBy("req_key").count().where("count > 1").count() == 0
    rows = proofs.join(leaves, "req_key", "left").select(
        "request_id", "leaf_idx", "proof", M.verified(F.col("hash"), F.col("proof"), root).alias("ok")
    ).collect()
    requests = spark.read.parquet(f"{odd_dir}/lookup_requests.parquet")
    assert sorted(r.request_id for r in rows) == sorted(r.request_id for r in requests.collect())
    assert all(r.ok for r in rows if r.leaf_idx is not None)
    assert all(r.proof is None for r in rows if r.leaf_idx is None)
