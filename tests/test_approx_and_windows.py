"""Approximate answers within their stated error of the exact ones, and the event-time windows."""

from __future__ import annotations

import datetime as dt

from logscope.plans import logs, text


def utc_naive(t: dt.datetime) -> dt.datetime:
    return t if t.tzinfo is None else t.astimezone(dt.timezone.utc).replace(tzinfo=None)


def exact(duck, sql):
    return duck.execute(sql).fetchall()


def test_distinct_clients_per_day_within_5_percent(spark, sf_dir, duck):
    truth = dict(exact(duck, logs.LOG_FIELDS_SQL +
                       "SELECT log_date, count(DISTINCT ip) FROM fields WHERE log_date IS NOT NULL GROUP BY log_date"))
    est = {r.log_date: r.est_clients for r in logs.approx_distinct_clients_per_day(spark, sf_dir).collect()}
    assert est.keys() == truth.keys()
    assert all(abs(est[d] - truth[d]) <= 0.05 * truth[d] for d in truth)


def test_distinct_paths_within_5_percent(spark, sf_dir, duck):
    truth = exact(duck, logs.LOG_FIELDS_SQL + "SELECT count(DISTINCT path) FROM fields")[0][0]
    est = logs.approx_distinct_paths(spark, sf_dir).collect()[0].est_paths
    assert abs(est - truth) <= 0.05 * truth


def test_size_percentiles_rank_error(spark, sf_dir, duck):
    sizes = {}
    for status, size in exact(duck, logs.LOG_FIELDS_SQL + "SELECT status_code, response_size FROM fields "
                                     "WHERE status_code IS NOT NULL AND response_size IS NOT NULL"):
        sizes.setdefault(status, []).append(size)
    for r in logs.approx_size_percentiles_per_status(spark, sf_dir).collect():
        group = sorted(sizes[r.status_code])
        n = len(group)
        assert r.n_sized == n
        for q, value in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            low = sum(1 for s in group if s < value)
            high = sum(1 for s in group if s <= value)
            target = q * n
            # some rank of the reported value lies within 1% of n of the target rank
            assert low - 0.01 * n <= target <= high + 0.01 * n


def test_heavy_hitter_paths(spark, sf_dir, duck):
    counts = dict(exact(duck, logs.LOG_FIELDS_SQL + "SELECT path, count(*) FROM fields WHERE path IS NOT NULL "
                                                    "GROUP BY path"))
    n = sum(counts.values())
    est = {r.path: r.est_hits for r in logs.approx_top_paths(spark, sf_dir).collect()}
    assert {p for p, c in counts.items() if c >= 0.01 * n} <= est.keys()
    assert all(counts[p] >= 0.009 * n and abs(est[p] - counts[p]) <= 0.001 * n for p in est)


def test_heavy_hitter_ngrams(spark, sf_dir, duck):
    counts = dict(exact(duck, text.NGRAM_COUNT_SQL))
    m = sum(counts.values())
    est = {r.ngram: r.est_freq for r in text.approx_top_ngrams(spark, sf_dir).collect()}
    assert {g for g, c in counts.items() if c >= 0.001 * m} <= est.keys()
    assert all(counts[g] >= 0.0009 * m and abs(est[g] - counts[g]) <= 0.0001 * m for g in est)


def test_scanner_is_flagged(spark, sf_dir):
    scored = {r.ip: r for r in logs.scanner_client_detection(spark, sf_dir).collect()}
    assert scored[logs.SCANNER_CLIENT].is_scanner
    flagged = [ip for ip, r in scored.items() if r.is_scanner]
    assert len(flagged) <= max(3, len(scored) // 50)
