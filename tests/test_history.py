"""The past of the store and sealed log files: against plain SQL, and on made-up writes."""

from __future__ import annotations

import datetime as dt
import hashlib
import random

import pytest
from pyspark.sql import functions as F

from logscope.operators import history as H
from logscope.operators import merkle as M
from logscope.operators.numbering import index_within
from logscope.plans import history, integrity
from tests.compare import assert_same_rows

CASES = [
    (history.tamper_history_job, history.TAMPER_HISTORY_SQL),
    (history.daily_store_changes_job, history.DAILY_STORE_CHANGES_SQL),
    (history.seal_log_files_job, history.SEAL_LOG_FILES_SQL),
]
WRITES = "write_id long, wr_key string, wr_value string, written_at timestamp, writer string"


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf_dir, duck, job, sql):
    expected = duck.execute(sql)
    names = [d[0] for d in expected.description]
    assert_same_rows(job(spark, sf_dir), expected.fetchall(), names)


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_keys_still_wrong_are_those_the_audit_finds(spark, small_dir):
    periods = history.tamper_history_job(spark, small_dir)
    wrong = {r.key for r in periods.where("wrong_until IS NULL").collect()}
    audit = integrity.tamper_audit_job(spark, small_dir)
    assert wrong == {r.key for r in audit.where("status IN ('modified', 'unexpected')").collect()}


def test_periods_of_a_busy_key(spark):
    # made-up writes: most go to one key, some are delivered twice, some share their time
    rng = random.Random(5)
    start = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    rows = [(k, "busy" if k % 3 else f"key {k % 5}", rng.choice(["right", "wrong", "bad"]), start + dt.timedelta(minutes=k // 4), rng.choice([None, "eve"])) for k in range(400)]
    published = spark.createDataFrame([("busy", sha("right")), ("key 1", sha("right"))], "key string, value_hash string")
    found = H.wrong_periods(spark.createDataFrame(rows + rows[::7], WRITES), published)
    expected = []
    for key in {row[1] for row in rows}:
        run = None
        for write_id, _, value, at, writer in [row for row in rows if row[1] == key]:
            if key in ("busy", "key 1") and value == "right":
                if run:
                    run[3] = at
                run = None
            elif run:
                run[4] += 1
            else:
                run = [key, write_id, at, None, 1, writer]
                expected.append(run)
    assert_same_rows(found, expected)


def test_periods_do_not_depend_on_how_busy_a_key_is(spark):
    # made-up writes: one key with most of them and many with few; copies, null keys, times and writers
    rng = random.Random(8)
    start = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    keys = ["busy"] * 300 + [f"key {k % 900}" for k in range(2700)] + [None] * 5
    rows = [
        (k, key, rng.choice(["right", "wrong"]), start + dt.timedelta(minutes=k // 3) if k % 50 else None, rng.choice([None, "eve", "bob"]))
        for k, key in enumerate(rng.sample(keys, len(keys)))
    ]
    writes = spark.createDataFrame(rows + rows[::5], WRITES)
    published = spark.createDataFrame([(f"key {k}", sha("right")) for k in range(0, 900, 2)] + [("busy", sha("right"))], "key string, value_hash string")
    judged = H.departures(writes, published)
    one_way, other_way = H._periods_by_key(judged), H._periods_over_ranges(judged)
    expected = one_way.collect()
    assert len(expected) > 900 and any(row.key is None for row in expected)
    assert_same_rows(other_way, expected)
    assert_same_rows(H.wrong_periods(writes, published), expected)


def test_usual_keys_are_not_put_in_ranges(spark, monkeypatch):
    # made-up writes: only those of the busy key need numbers over several tasks
    numbered = []
    monkeypatch.setattr(H, "index_within", lambda df, *rest: numbered.append({row.key for row in df.select("key").distinct().collect()}) or index_within(df, *rest))
    at = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    rows = [(k, "busy" if k % 2 else f"key {k}", "wrong", at, None) for k in range(4000)]
    published = spark.createDataFrame([("busy", sha("right"))], "key string, value_hash string")
    assert H.wrong_periods(spark.createDataFrame(rows, WRITES), published).count() == 2001
    assert numbered == [{"busy"}, {"busy"}]


def test_daily_changes_lead_to_the_current_store(spark, small_dir, tmp_path):
    changes = history.daily_store_changes_job(spark, small_dir, str(tmp_path / "out"))
    last = changes.groupBy("key").agg(F.max_by("new_hash", "change_date").alias("value_hash"))
    published = spark.read.parquet(str(tmp_path / "out/published"))
    replica = published.join(last, "key", "left_anti").unionByName(last)
    store = integrity.upsert_store(spark, small_dir)
    assert replica.exceptAll(store).isEmpty() and store.exceptAll(replica).isEmpty()
    one = changes.first()["change_date"]
    assert spark.read.parquet(str(tmp_path / f"out/changes/change_date={one}")).count() == changes.where(F.col("change_date") == one).count()


@pytest.mark.parametrize("block_bits", [1, 2, 10])
def test_roots_of_many_groups_match_brute_force(spark, block_bits):
    sizes = {"a": 1, "b": 2, None: 5, "large": 70, "d": 7}
    rows = [(group, 1000 - k, f"{group}{k}") for group, size in sizes.items() for k in range(size)]
    leaves = index_within(spark.createDataFrame(rows, "g string, at long, v string"), "g", [F.col("at")])
    found = M.group_roots(leaves.select("g", "idx", F.sha2("v", 256).alias("hash")), "g", block_bits)
    expected = []
    for group, size in sizes.items():
        level = [hashlib.sha256(f"{group}{k}".encode()).digest() for k in reversed(range(size))]
        while len(level) > 1:
            level = [hashlib.sha256(b"".join(level[k : k + 2])).digest() if k + 1 < len(level) else level[k] for k in range(0, len(level), 2)]
        expected.append((group, size, level[0].hex()))
    assert_same_rows(found, expected)


def test_rows_of_few_groups_are_not_shuffled_for_their_numbers(spark, capsys):
    table = spark.range(3000).select((F.col("id") % 3).cast("string").alias("g"), "id", F.sha2(F.col("id").cast("string"), 256).alias("hash"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "50k")  # less than the rows, more than one row for each group and range
    try:
        numbered = index_within(table, "g", [F.col("id")])
        numbered.explain()
        plan = capsys.readouterr().out
        assert numbered.where(F.col("idx") != F.floor(F.col("id") / 3)).isEmpty() and numbered.count() == 3000
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_positions_within_groups_do_not_depend_on_ranges(spark):
    rows = [(k % 7 and "hot", k * 37 % 101) for k in range(101)]
    table = spark.createDataFrame([(g or None, v) for g, v in rows], "g string, v long")
    for partitions in (1, 5, 40):
        found = index_within(table, "g", [F.col("v")], partitions=partitions).collect()
        for group in (None, "hot"):
            some = sorted((r.idx, r.v) for r in found if r.g == group)
            assert [i for i, _ in some] == list(range(len(some))) and [v for _, v in some] == sorted(v for _, v in some)
