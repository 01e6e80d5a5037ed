"""Alerts for store writes that depart from the published data, as the writes arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logscope.operators import history as H
from logscope.operators import store as S
from logscope.session import new_output_dir, read_table
from logscope.streaming.common import batch_partition_writer, read_batches, run_available, table_stream

ALERT_SCHEMA = "write_id bigint, key string, written_at timestamp, writer string, status string"


def tamper_alert_stream(writes: DataFrame, published: DataFrame, alerts_path: str, checkpoint: str) -> None:
    """One alert in ``alerts_path`` for every write that leaves another value than the published one.

    The state store remembers the id of every write, without a time limit: a write may be delivered
    again at any time, also after a restart, and still has one alert. Each micro-batch is then looked
    up in ``published`` (``key``, ``value_hash``), which is read but never copied, and a key that most writes go
    to is spread over all tasks.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        # a batch is read several times to find its busy keys
        batch.persist()
        alerts = H.departures(batch, published).where("status != 'verified'")
        batch_partition_writer(alerts_path)(alerts, batch_id)
        batch.unpersist()

    run_available(writes.dropDuplicates(["write_id"]).writeStream.foreachBatch(write), checkpoint)


def stream_tamper_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_output_dir(spark, "stream-alerts")
    published = S.load_hashed(read_table(spark, data_dir, "owner_records"), "rec_key", "rec_value", f"{root}/published")
    tamper_alert_stream(table_stream(spark, data_dir, "store_writes"), published, f"{root}/alerts", f"{root}/checkpoint")
    return read_batches(spark, f"{root}/alerts", ALERT_SCHEMA).drop("batch_id")


#: The same alerts in SQL (DuckDB dialect).
TAMPER_ALERTS_SQL = """
SELECT DISTINCT w.write_id, w.wr_key AS key, w.written_at, w.writer,
       CASE WHEN o.rec_key IS NULL THEN 'unexpected' ELSE 'modified' END AS status
FROM store_writes w LEFT JOIN owner_records o ON o.rec_key = w.wr_key
WHERE o.rec_key IS NULL OR o.rec_value <> w.wr_value
"""
