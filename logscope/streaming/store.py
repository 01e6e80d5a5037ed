"""Streaming store upserts and verified lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logscope.functions.hashing import text_digest
from logscope.operators import store as S
from logscope.plans import integrity
from logscope.session import new_output_dir, read_table
from logscope.streaming.common import (
    batch_partition_writer,
    merging_writer,
    read_batches,
    read_current,
    run_available,
    table_stream,
)

_CHANGE_SCHEMA = "key string, value_hash string, written_at timestamp, write_id bigint"
_ANSWER_SCHEMA = (
    "request_id bigint, req_key string, value_hash string, leaf_idx bigint, verified boolean, status string"
)


def store_upsert_stream(writes: DataFrame, changes_path: str, checkpoint: str) -> None:
    """Each micro-batch's winning write per key goes to a batch partition of ``changes_path``.

    Writes may arrive in any order and twice; the winner is decided by (written_at,
    write_id) when the store is read, so arrival order and re-delivery change nothing.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        winners = batch.groupBy(F.col("wr_key").alias("key")).agg(
            F.max_by(
                F.struct(text_digest(F.col("wr_value")).alias("value_hash"), "written_at", "write_id"),
                F.struct("written_at", "write_id"),
            ).alias("w")
        )
        merging_writer(changes_path, _winners)(winners.select("key", "w.value_hash", "w.written_at", "w.write_id"),
                                               batch_id)

    run_available(writes.writeStream.foreachBatch(write), checkpoint)


def _winners(changes: DataFrame) -> DataFrame:
    """The last write of each key."""
    last = F.max_by(F.struct("value_hash", "written_at", "write_id"), F.struct("written_at", "write_id"))
    return changes.groupBy("key").agg(last.alias("w")).select("key", "w.*")


def merged_store(spark: SparkSession, base: DataFrame, changes_path: str) -> DataFrame:
    """The store as of now: the base snapshot merged with every change, last write winning."""
    winners = _winners(read_current(spark, changes_path, _CHANGE_SCHEMA)).select("key", "value_hash")
    kept = base.join(winners.select("key"), "key", "left_anti")
    return kept.select("key", "value_hash").unionByName(winners)


def verified_lookup_stream(view: integrity.ReaderView, requests: DataFrame, answers_path: str,
                           checkpoint: str) -> None:
    """Answers each micro-batch of requests against the fixed reader view."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch_partition_writer(answers_path)(integrity.answer_requests(view, batch), batch_id)

    run_available(requests.select("request_id", "req_key").writeStream.foreachBatch(write), checkpoint)


def stream_store_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_output_dir(spark, "stream-store")
    base = S.load_hashed(read_table(spark, data_dir, "owner_records"), "rec_key", "rec_value", f"{root}/base")
    store_upsert_stream(table_stream(spark, data_dir, "store_writes"), f"{root}/changes", f"{root}/checkpoint")
    return merged_store(spark, base, f"{root}/changes")


def stream_verified_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_output_dir(spark, "stream-lookups")
    view = integrity.reader_view(spark, data_dir, f"{root}/reader")
    verified_lookup_stream(view, table_stream(spark, data_dir, "lookup_requests"), f"{root}/answers",
                           f"{root}/checkpoint")
    answers = read_batches(spark, f"{root}/answers", _ANSWER_SCHEMA)
    return answers.drop("batch_id")
