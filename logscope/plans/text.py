"""Jobs over text: character n-grams of ``text_lines`` and byte totals of ``totals_lines``."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from logscope.operators import ngrams, search, sketches
from logscope.operators.traffic import top_clients_by_bytes
from logscope.plans.common import materialize
from logscope.session import new_output_dir, read_table
from logscope.sources.text import parse_totals, write_totals


log = logging.getLogger(__name__)

INDEX_SCHEMA = "ngram string, file_path string, freq bigint, first_line int"


def _observed(observation: Observation, name: str):
    """An observed metric, or None when the plan produced none (an empty input can be
    planned without the observing step)."""
    try:
        return observation.get.get(name)
    except Py4JJavaError:
        return None


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_lines")


def ngram_count_job(spark: SparkSession, data_dir: str, n: int = 3, out: str | None = None) -> DataFrame:
    """Gram counts omitting each token's last gram, written as ``gram<TAB>count`` in gram order."""
    ngrams._check_n(n)
    counts = materialize(ngrams.char_ngram_counts(_lines(spark, data_dir), "line", n, drop_last=True))
    write_totals(counts, out or new_output_dir(spark, "ngram-counts"), "ngram", "freq")
    return counts


def char_ngram_counts_full(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Every gram of every token, the last one included."""
    return ngrams.char_ngram_counts(_lines(spark, data_dir), "line", n, drop_last=False)


def ngram_index_job(spark: SparkSession, data_dir: str, n: int = 3, out: str | None = None) -> DataFrame:
    """Writes an index of the files that hold each gram, so that a text search opens only files that can match.

    The index is cut into ranges of grams and sorted: a lookup skips all files and row groups that cannot hold it.
    """
    path = out or new_output_dir(spark, "ngram-index")
    index = ngrams.ngram_index(_lines(spark, data_dir), "file_path", "line_no", "line", n)
    ranges = index.repartitionByRange("ngram", "file_path").sortWithinPartitions("ngram", "file_path")
    ranges.write.mode("errorifexists").parquet(path)
    return spark.read.schema(INDEX_SCHEMA).parquet(path)


def top_ngrams(spark: SparkSession, data_dir: str, n: int = 3, k: int = 100) -> DataFrame:
    return ngrams.top_ngrams(ngrams.char_ngram_counts(_lines(spark, data_dir), "line", n, drop_last=True), k)


#: What the text search looks for unless told otherwise.
SEARCH_TEXTS = ("limit</name>", "retry buffer", "Schlüssel", "メモリキュー", "🚀✓")


def build_text_store(spark: SparkSession, data_dir: str, out: str | None = None) -> str:
    """Writes the lines, a folder for each text file, the list of files and the trigram index; returns the store's path."""
    path = out or new_output_dir(spark, "text-store")
    _lines(spark, data_dir).hint("rebalance", "file_path").write.mode("errorifexists").partitionBy("file_path").parquet(f"{path}/lines")
    # a text too short for the index needs the names of all files; listed here, no file is opened for them
    _lines(spark, data_dir).select("file_path").distinct().write.mode("errorifexists").parquet(f"{path}/files")
    ngram_index_job(spark, data_dir, out=f"{path}/index")
    return path


def search_text_store(spark: SparkSession, store: str, texts: Sequence[str]) -> DataFrame:
    """Every line that holds one of the texts, from a store of :func:`build_text_store`.

    The index decides which files can match, and only their folders are read.
    """
    lines = spark.read.schema("text_line_id bigint, line_no int, line string, file_path string").parquet(f"{store}/lines")
    index = spark.read.schema(INDEX_SCHEMA).parquet(f"{store}/index")
    files = spark.read.schema("file_path string").parquet(f"{store}/files")
    candidates = search.candidate_files(index, files, texts)
    found = search.matching_lines(lines, candidates)
    return found.select("search_text", "text_line_id", "file_path", "line_no", "line")


def text_search_job(spark: SparkSession, data_dir: str, texts: Sequence[str] = SEARCH_TEXTS) -> DataFrame:
    """Every line of the text files that holds one of several texts, whole words or not."""
    return search_text_store(spark, build_text_store(spark, data_dir), texts)


def approx_top_ngrams(spark: SparkSession, data_dir: str, n: int = 3, min_share: float = 0.001) -> DataFrame:
    """Grams making up at least ``min_share`` of all occurrences, from a frequent-items sketch."""
    grams = _lines(spark, data_dir).select(F.explode(ngrams.ngram_column("line", n, drop_last=True)).alias("ngram"))
    return sketches.heavy_hitters(grams, "ngram", min_share, 131072, "ngram", "est_freq")


def read_totals(spark: SparkSession, data_dir: str, observation: Observation | None = None) -> DataFrame:
    """``key total`` lines of earlier byte-sum runs as rows, skipping short and non-numeric lines.

    The number of lines skipped for a non-numeric total is logged, and reported through
    ``observation`` (``bad_totals``).
    """
    obs = observation or Observation("read_totals")
    totals = materialize(parse_totals(read_table(spark, data_dir, "totals_lines"), observation=obs))
    log.warning("read_totals skipped %s lines whose total is not a whole number", _observed(obs, "bad_totals") or 0)
    return totals


def top_three_clients_job(spark: SparkSession, data_dir: str, k: int = 3, out: str | None = None,
                          observation: Observation | None = None) -> DataFrame:
    """Re-sums per-client totals and keeps the ``k`` largest distinct totals, one client each.

    Lines whose total is not a whole number are counted in ``observation`` (``bad_totals``).
    Writes ``client<TAB>total`` lines in rank order.
    """
    obs = observation or Observation("totals")
    totals = parse_totals(read_table(spark, data_dir, "totals_lines"), observation=obs)
    top = materialize(top_clients_by_bytes(totals.select(F.col("key").alias("ip"), F.col("total").alias("total_bytes")),
                                           k, collapse_ties=True))
    write_totals(top, out or new_output_dir(spark, "top-clients"), "ip", "total_bytes",
                 order_by=[F.desc("total_bytes")])
    bad = _observed(obs, "bad_totals")
    if bad is not None:
        log.info("top_three_clients_job skipped %s lines whose total is not a whole number", bad)
    return top


def top_clients_by_bytes_plain(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Ordinary top-k clients by re-summed totals; equal totals keep their own rows."""
    totals = parse_totals(read_table(spark, data_dir, "totals_lines"))
    return top_clients_by_bytes(totals.select(F.col("key").alias("ip"), F.col("total").alias("total_bytes")),
                                k, collapse_ties=False)


# --- the same answers in SQL ------------------------------------------------------------------------
# The same counts stated in plain SQL (DuckDB dialect), used by the tests.

_GRAMS_SQL = r"""
WITH tokens AS (
  SELECT unnest(regexp_split_to_array(line, '[ \t\n\r\f]+')) AS t FROM text_lines
), grams AS (
  SELECT substring(t, p, 3) AS ngram
  FROM (SELECT t, unnest(generate_series(1, length(t) - 3 + {extra})) AS p
        FROM tokens WHERE length(t) - 3 + {extra} >= 1)
)
"""

NGRAM_COUNT_SQL = _GRAMS_SQL.format(extra=0) + "SELECT ngram, count(*) AS freq FROM grams GROUP BY ngram"

CHAR_NGRAM_COUNTS_FULL_SQL = _GRAMS_SQL.format(extra=1) + "SELECT ngram, count(*) AS freq FROM grams GROUP BY ngram"

TOP_NGRAMS_SQL = _GRAMS_SQL.format(extra=0) + """
SELECT CAST(row_number() OVER (ORDER BY freq DESC, ngram) AS INTEGER) AS rank, ngram, freq
FROM (SELECT ngram, count(*) AS freq FROM grams GROUP BY ngram)
QUALIFY rank <= 100
"""

_TOTALS_SQL = r"""
WITH toks AS (
  SELECT regexp_split_to_array(regexp_replace(line, '\s+$', ''), '\s+') AS tk FROM totals_lines
), totals AS (
  SELECT tk[1] AS key, TRY_CAST(tk[2] AS BIGINT) AS total FROM toks
  WHERE len(tk) >= 2 AND regexp_full_match(tk[2], '[+-]?[0-9]+') AND TRY_CAST(tk[2] AS BIGINT) IS NOT NULL
)
"""

READ_TOTALS_SQL = _TOTALS_SQL + "SELECT key, total FROM totals"

TOP_THREE_CLIENTS_SQL = _TOTALS_SQL + """
, sums AS (SELECT key AS ip, CAST(sum(total) AS BIGINT) AS total_bytes FROM totals GROUP BY key)
SELECT max(ip) AS ip, total_bytes FROM sums GROUP BY total_bytes ORDER BY total_bytes DESC LIMIT 3
"""

TOP_CLIENTS_BY_BYTES_PLAIN_SQL = _TOTALS_SQL + """
, sums AS (SELECT key AS ip, CAST(sum(total) AS BIGINT) AS total_bytes FROM totals GROUP BY key)
SELECT CAST(row_number() OVER (ORDER BY total_bytes DESC, ip) AS INTEGER) AS rank, ip, total_bytes
FROM sums QUALIFY rank <= 3
"""

TEXT_SEARCH_SQL = """
SELECT search_text, text_line_id, file_path, line_no, line
FROM text_lines, (SELECT unnest(['limit</name>', 'retry buffer', 'Schlüssel', 'メモリキュー', '🚀✓']) AS search_text)
WHERE contains(line, search_text)
"""
