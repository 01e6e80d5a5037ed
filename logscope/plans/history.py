"""Jobs on the past of the stored data: tampering over time, daily changes, sealed log files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logscope.functions.hashing import text_digest
from logscope.operators import history as H
from logscope.operators import merkle as M
from logscope.operators import store as S
from logscope.operators.numbering import index_within
from logscope.plans.common import access_lines
from logscope.plans.integrity import owner_records
from logscope.session import new_output_dir, read_table


def tamper_history_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """During which periods each stored key differed from its published value, and who began each."""
    published = S.load_hashed(owner_records(spark, data_dir), "rec_key", "rec_value", out or new_output_dir(spark, "published-store"))
    return H.wrong_periods(read_table(spark, data_dir, "store_writes"), published)


def daily_store_changes_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Writes what changed in the store each day, one folder a day, for replicas that catch up day by day."""
    path = out or new_output_dir(spark, "store-changes")
    published = S.load_hashed(owner_records(spark, data_dir), "rec_key", "rec_value", f"{path}/published")
    changes = H.daily_changes(read_table(spark, data_dir, "store_writes"), published)
    # rebalanced by day, a busy day is written by several tasks and a quiet one by a single one
    changes.hint("rebalance", "change_date").write.mode("errorifexists").partitionBy("change_date").parquet(f"{path}/changes")
    stored = spark.read.schema("key string, old_hash string, new_hash string, change_date date").parquet(f"{path}/changes")
    return stored.select("change_date", "key", "old_hash", "new_hash")


def seal_log_files_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Seals each log file with the root of a hash tree over its lines, and writes the table of roots.

    Keep the table apart from the log: a line changed or moved later gives its file another root.
    """
    path = out or new_output_dir(spark, "log-seals")
    hashed = access_lines(spark, data_dir).select("source", "line_id", text_digest(F.col("line")).alias("hash"))
    seals = M.group_roots(index_within(hashed, "source", [F.col("line_id")]), "source").withColumnRenamed("n_leaves", "n_lines")
    seals.write.mode("errorifexists").parquet(path)
    return spark.read.schema("source string, n_lines bigint, root string").parquet(path)


# --- the same answers in SQL (DuckDB dialect) --------------------------------------------------

TAMPER_HISTORY_SQL = """
WITH writes AS (
  SELECT DISTINCT w.write_id, w.wr_key AS key, w.written_at, w.writer,
         o.rec_key IS NULL OR o.rec_value <> w.wr_value AS wrong
  FROM store_writes w LEFT JOIN owner_records o ON o.rec_key = w.wr_key
), ordered AS (
  SELECT *, row_number() OVER k - sum(CAST(wrong AS INTEGER)) OVER k AS run, lead(written_at) OVER k AS next_at
  FROM writes WINDOW k AS (PARTITION BY key ORDER BY written_at, write_id)
)
SELECT key, arg_min(write_id, (written_at, write_id)) AS first_write_id, min(written_at) AS wrong_since,
       list(next_at ORDER BY written_at, write_id)[-1] AS wrong_until, count(*) AS n_writes,
       list(writer ORDER BY written_at, write_id)[1] AS first_writer
FROM ordered WHERE wrong GROUP BY key, run
"""

DAILY_STORE_CHANGES_SQL = """
WITH by_day AS (
  SELECT CAST(written_at AS DATE) AS change_date, wr_key AS key, sha256(wr_value) AS new_hash FROM store_writes
  QUALIFY row_number() OVER (PARTITION BY CAST(written_at AS DATE), wr_key ORDER BY written_at DESC, write_id DESC) = 1
), states AS (
  SELECT * FROM by_day UNION ALL SELECT NULL, rec_key, sha256(rec_value) FROM owner_records
), compared AS (
  SELECT change_date, key, lag(new_hash) OVER (PARTITION BY key ORDER BY change_date NULLS FIRST) AS old_hash, new_hash FROM states
)
SELECT * FROM compared WHERE change_date IS NOT NULL AND old_hash IS DISTINCT FROM new_hash
"""

SEAL_LOG_FILES_SQL = """
WITH RECURSIVE leaves AS (
  SELECT source, row_number() OVER (PARTITION BY source ORDER BY line_id) - 1 AS idx, sha256(line) AS hash FROM access_lines
), top AS (
  SELECT CAST(ceil(log2(max(idx) + 1)) AS INTEGER) AS top_level FROM leaves
), tree(source, level, idx, hash) AS (
  SELECT source, 0, idx, hash FROM leaves
  UNION ALL
  SELECT source, level + 1, idx // 2,
         CASE WHEN count(*) = 2 THEN sha256(unhex(string_agg(hash, '' ORDER BY idx))) ELSE min(hash) END
  FROM tree WHERE level < (SELECT top_level FROM top) GROUP BY source, level, idx // 2
)
SELECT source, (SELECT count(*) FROM leaves WHERE leaves.source = tree.source) AS n_lines, hash AS root
FROM tree WHERE level = (SELECT top_level FROM top)
"""
