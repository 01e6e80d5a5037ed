"""Every log job against its plain-SQL statement over the same tables (sf0.01)."""

from __future__ import annotations

import pytest

from logscope.plans import logs
from tests.compare import assert_same_rows

CASES = [
    (logs.split_log_fields, logs.SPLIT_LOG_FIELDS_SQL),
    (logs.smilies_hits_job, logs.SMILIES_HITS_SQL),
    (logs.client_hits_job, logs.CLIENT_HITS_SQL),
    (logs.method_counts_job, logs.METHOD_COUNTS_SQL),
    (logs.most_hit_path_job, logs.MOST_HIT_PATH_SQL),
    (logs.most_frequent_client_job, logs.MOST_FREQUENT_CLIENT_SQL),
    (logs.post_requests_job, logs.POST_REQUESTS_SQL),
    (logs.not_found_count_job, logs.NOT_FOUND_COUNT_SQL),
    (logs.bytes_on_date_job, logs.BYTES_ON_DATE_SQL),
    (logs.bytes_200_on_date_job, logs.BYTES_200_ON_DATE_SQL),
    (logs.bytes_per_client_job, logs.BYTES_PER_CLIENT_SQL),
    (logs.write_totals_job, logs.WRITE_TOTALS_SQL),
    (logs.top_clients_by_bytes, logs.TOP_CLIENTS_BY_BYTES_SQL),
    (logs.partitioned_log_write, logs.SPLIT_LOG_FIELDS_SQL),
    (logs.status_counts, logs.STATUS_COUNTS_SQL),
    (logs.hits_per_day, logs.HITS_PER_DAY_SQL),
    (logs.bytes_per_day, logs.BYTES_PER_DAY_SQL),
    (logs.daily_traffic_summary, logs.DAILY_TRAFFIC_SUMMARY_SQL),
    (logs.hourly_hits, logs.HOURLY_HITS_SQL),
    (logs.client_hits_all, logs.CLIENT_HITS_ALL_SQL),
    (logs.client_status_profile, logs.CLIENT_STATUS_PROFILE_SQL),
    (logs.response_size_stats_per_status, logs.RESPONSE_SIZE_STATS_SQL),
    (logs.bytes_per_client_per_day, logs.BYTES_PER_CLIENT_PER_DAY_SQL),
    (logs.method_status_counts, logs.METHOD_STATUS_COUNTS_SQL),
    (logs.bytes_per_path_per_day, logs.BYTES_PER_PATH_PER_DAY_SQL),
    (logs.top_paths_k, logs.TOP_PATHS_K_SQL),
    (logs.top_clients_by_hits_k, logs.TOP_CLIENTS_BY_HITS_K_SQL),
    (logs.top_not_found_paths, logs.TOP_NOT_FOUND_PATHS_SQL),
    (logs.top_paths_per_day, logs.TOP_PATHS_PER_DAY_SQL),
    (logs.parse_access_log, logs.PARSE_ACCESS_LOG_SQL),
    (logs.rejected_lines, logs.REJECTED_LINES_SQL),
    (logs.reject_reason_counts, logs.REJECT_REASON_COUNTS_SQL),
    (logs.reject_report_job, logs.REJECT_REPORT_SQL),
    (logs.extract_log_records, logs.EXTRACT_LOG_RECORDS_SQL),
    (logs.parse_log_job, logs.PARSE_LOG_TABLE_SQL),
    (logs.browser_token_counts, logs.BROWSER_TOKEN_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf_dir, duck, job, sql):
    result = job(spark, sf_dir)
    expected = duck.execute(sql)
    names = [d[0] for d in expected.description]
    assert_same_rows(result, expected.fetchall(), names)
