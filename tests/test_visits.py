"""Visits and the jobs built on them, against plain SQL and on a few made-up log lines."""

from __future__ import annotations

import hashlib
import random
import re
from pathlib import Path

import pytest

from logscope.operators import logs as L
from logscope.operators import traffic as T
from logscope.operators import visits as V
from logscope.plans import visits
from logscope.streaming.visits import  stream_client_sessions
from tests.compare import assert_same_rows

CASES = [
    (visits.client_sessions_job, visits.CLIENT_SESSIONS_SQL),
    (visits.peak_visits_job, visits.PEAK_VISITS_SQL),
    (visits.cache_savings_job, visits.CACHE_SAVINGS_SQL),
    (stream_client_sessions, visits.CLIENT_SESSIONS_SQL),
    (visits.navigation_flows_job, visits.NAVIGATION_FLOWS_SQL),
    (visits.client_retention_job, visits.CLIENT_RETENTION_SQL),
    (visits.broken_links_job, visits.BROKEN_LINKS_SQL),
    (visits.reshipped_lines_job, visits.RESHIPPED_LINES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf_dir, duck, job, sql):
    expected = duck.execute(sql)
    names = [d[0] for d in expected.description]
    assert_same_rows(job(spark, sf_dir), expected.fetchall(), names)


def test_visits_go_on_across_hours_and_end_after_the_pause(spark):
    # log lines made up for the test
    times = ["10:50:00", "10:59:59", "11:29:59", "12:00:00", "12:00:00", "25:00:00"]
    lines = [(k, f'a - - [01/Feb/2021:{time} +0000] "GET /{k} HTTP/1.1" 200 {k}') for k, time in enumerate(times)]
    requests = V.client_requests(spark.createDataFrame([*lines, (9, ""), (10, None)], "line_id long, line string"))
    found = sorted((r.hits, r.total_bytes, r.entry_path, r.exit_path) for r in V.client_sessions(requests).collect())
    assert found == [(2, 7, "/3", "/4"), (3, 3, "/0", "/2")]
    moves = {(r.from_path, r.to_path, r.moves, r.clients) for r in V.navigation_flows(requests).collect()}
    assert moves == {("/0", "/1", 1, 1), ("/1", "/2", 1, 1), ("/3", "/4", 1, 1)}


def test_written_log_holds_each_line_once(spark, small_dir, tmp_path):
    visits.reshipped_lines_job(spark, small_dir, str(tmp_path / "log")).count()
    lines = spark.read.parquet(f"{small_dir}/access_lines.parquet")
    written = spark.read.parquet(str(tmp_path / "log"))
    first = lines.groupBy("line").agg({"line_id": "min"}).withColumnRenamed("min(line_id)", "line_id")
    assert written.count() == first.count()
    assert written.select("line_id", "source", "line").exceptAll(lines.join(first, ["line", "line_id"]).select("line_id", "source", "line")).isEmpty()


def test_most_visits_at_once(spark):
    # visits made up for the test: (start, end) in seconds of 1970-01-01
    spans = [(3000, 3500), (3500, 3500), (3500, 7300), (3599, 3700), (3600, 3600), (7300, 7300), (20000, 20000)]
    table = spark.createDataFrame(spans, "first long, last long").selectExpr("timestamp_seconds(first) AS session_start", "timestamp_seconds(last) AS session_end")
    found = V.peak_visits(table).selectExpr("unix_timestamp(hour_start)", "peak_visits", "unix_timestamp(peak_at)").collect()
    assert sorted(map(tuple, found)) == [(0, 3, 3500), (3600, 3, 3600), (7200, 2, 7300), (18000, 1, 20000)]


def test_sizes_are_carried_over_minutes(spark):
    # log lines made up for the test; the last one was written late
    answers = [("10:00:01", 304, 0), ("10:00:02", 200, 70), ("10:00:02", 304, 0), ("10:05:00", 304, 5), ("10:05:01", 200, "-"), ("11:00:00", 304, 0), ("10:30:00", 200, 9)]
    lines = [(k, f'a - - [01/Feb/2021:{time} +0000] "get /x HTTP/1.1" {status} {size}') for k, (time, status, size) in enumerate(answers)]
    lines += [(20, 'a - - [01/Feb/2021:10:00:00 +0000] "POST /x HTTP/1.1" 200 1000'), (21, None)]
    requests = V.timed_requests(spark.createDataFrame(lines, "line_id long, line string"))
    assert [tuple(row) for row in T.cache_savings(requests).collect()] == [("/x", 4, 1, 149)]


def disguised(line: str) -> str:
    text, ending = (line[:-1], "\r") if line.endswith("\r") else (line, "")
    tokens = text.split(" ")
    if tokens[0]:
        digest = hashlib.sha256(("example-secret" + tokens[0]).encode()).digest()
        alias = ".".join(str(int.from_bytes(digest[k : k + 2], "big")) for k in range(0, 8, 2))
        tokens[0] = alias if re.fullmatch(r"[0-9]+(\.[0-9]+){3}", tokens[0]) else "h" + alias
    if len(tokens) > 2 and tokens[2] not in ("", "-"):
        tokens[2] = "user"
    return " ".join(tokens) + ending


def test_shared_log_keeps_all_but_names(spark, tmp_path):
    # log lines made up for the test
    texts = ["192.0.2.1 - ann [x] \"GET / HTTP/1.1\"  end ", "host.example - - x\r", "", " ", "a", "a b", "a  ", "é  c\r", "192.0.2.1 - bob\r", "\r"]
    rows = [(k, f"log{k % 2}", text) for k, text in enumerate(texts * 30)]
    rows += [(1000, None, "a - b"), (1001, "", "a - b"), (1002, None, "c"), (1003, "", "c")]
    random.Random(1).shuffle(rows)
    spark.createDataFrame(rows, "line_id long, source string, line string").write.parquet(str(tmp_path / "access_lines.parquet"))
    shared = visits.share_log_job(spark, str(tmp_path), str(tmp_path / "shared"))
    assert {r.line_id: r.line for r in shared.collect()} == {k: disguised(text) for k, _, text in rows}
    for name in ("log0", "log1"):
        files = sorted((tmp_path / "shared" / f"source={name}").glob("part-*"))
        written = b"".join(Path(file).read_bytes() for file in files).decode()
        assert written == "".join(disguised(text) + "\n" for _, source, text in sorted(rows) if source == name)


def optimized_plan(table) -> str:
    return table._jdf.queryExecution().optimizedPlan().toString()


def test_each_client_is_hashed_once_per_line(spark):
    lines = spark.range(3).selectExpr("id AS line_id", "'log' AS source", "concat('192.0.2.', id, ' - - x') AS line")
    assert optimized_plan(L.disguised_lines(lines, "example-secret")).count("sha2(") == 1


def test_requests_are_summed_up_before_any_are_put_in_order(spark):
    lines = spark.range(3).selectExpr("id AS line_id", "concat('192.0.2.', id, ' - - x') AS line")
    plan = optimized_plan(V.peak_visits(V.client_sessions(V.client_requests(lines))))
    assert "Window" in plan and "Window" not in plan[plan.rindex("Aggregate") :]
    assert "Union" not in plan  # each visit is found once
