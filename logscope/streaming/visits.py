"""Client visits as a stream: one current row per visit, late log lines included."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logscope.operators import visits as V
from logscope.session import new_output_dir
from logscope.streaming.common import BATCH_COLUMN, batch_partition_writer, read_batches, run_available, table_stream

_VISITS = (
    "ip string, session_start timestamp, session_end timestamp, hits bigint, total_bytes bigint, "
    "entry_path string, exit_path string, first_id bigint, last_id bigint"
)


def client_session_stream(lines: DataFrame, path: str, checkpoint: str) -> None:
    """Keeps the table of visits below ``path`` up to date with the log lines that arrive.

    A late line may lengthen a visit or join two, whatever their age. So each micro-batch writes the
    whole table anew beside the earlier state, which readers go on using until it is complete; a
    batch that is repeated after a failure starts from the same earlier state. Visits are far fewer
    than lines; still, let batches be large. Older states may be removed between runs.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        known = _state(batch.sparkSession, path, before=batch_id)
        pieces = V.visit_pieces(V.client_requests(batch))
        batch_partition_writer(path)(V.joined_visits(known.unionByName(pieces)), batch_id)

    run_available(lines.writeStream.foreachBatch(write), checkpoint)


def _state(spark: SparkSession, path: str, before: int | None = None) -> DataFrame:
    """The newest table of visits, or the newest one of a batch before the given one."""
    states = read_batches(spark, path, _VISITS)
    if before is not None:
        states = states.where(F.col(BATCH_COLUMN) < before)
    newest = states.agg(F.max(BATCH_COLUMN)).first()[0]
    return states.where(F.col(BATCH_COLUMN) == F.lit(newest)).drop(BATCH_COLUMN)


def current_sessions(spark: SparkSession, path: str) -> DataFrame:
    """One row per visit of all lines that have arrived."""
    return _state(spark, path).drop("first_id", "last_id")


def stream_client_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_output_dir(spark, "stream-sessions")
    client_session_stream(table_stream(spark, data_dir, "access_lines"), f"{root}/visits", f"{root}/checkpoint")
    return current_sessions(spark, f"{root}/visits")
