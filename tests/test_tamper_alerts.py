"""Alerts for departing writes: each once, whatever is delivered again and whenever."""

from __future__ import annotations

from logscope.streaming import alerts
from tests.compare import assert_same_rows

WRITES = "write_id bigint, wr_key string, wr_value string, written_at timestamp, writer string"


def test_alerts_match_sql(spark, sf_dir, duck):
    expected = duck.execute(alerts.TAMPER_ALERTS_SQL)
    names = [d[0] for d in expected.description]
    assert_same_rows(alerts.stream_tamper_alerts(spark, sf_dir), expected.fetchall(), names)
