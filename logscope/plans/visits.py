"""Jobs on how clients use the site: visits, ways through it, returning clients, dead links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logscope.functions.logfields import positional_fields
from logscope.operators import logs as L
from logscope.operators import traffic as T
from logscope.operators import visits as V
from logscope.plans.common import access_lines, log_fields
from logscope.plans.logs import LOG_FIELDS_SQL, PARSE_LOG_TABLE_SQL
from logscope.session import new_output_dir


def client_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every client's visits: start, end, requests, bytes, entry and exit."""
    return V.client_sessions(V.client_requests(access_lines(spark, data_dir)))


def peak_visits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most visits under way at once in every hour, to size the servers."""
    return V.peak_visits(client_sessions_job(spark, data_dir))


def cache_savings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bytes that browser caches save per path."""
    return T.cache_savings(V.timed_requests(access_lines(spark, data_dir)))


def share_log_job(spark: SparkSession, data_dir: str, out: str | None = None, secret: str = "example-secret") -> DataFrame:
    """Writes a copy of the log for others, with clients and users disguised, and returns its lines.

    The copy is text, one folder per log file; its part files follow the order of the lines. Use a
    secret of your own.
    """
    lines = access_lines(spark, data_dir)
    named = lines.withColumn("source", F.nullif("source", F.lit("")))  # lines without a log file share a folder
    # ordered first: finding the ranges reads all lines once more, which would disguise them once more, too
    in_order = L.disguised_lines(named.repartitionByRange("source", "line_id").sortWithinPartitions("source", "line_id"), secret)
    in_order.select("source", "line").write.mode("errorifexists").partitionBy("source").text(out or new_output_dir(spark, "shared-log"))
    return L.disguised_lines(lines, secret)


def navigation_flows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moves from page to page within visits, to see the ways through the site."""
    return V.navigation_flows(V.client_requests(access_lines(spark, data_dir)))


def client_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many clients of each month come back in later months."""
    return V.client_retention(log_fields(spark, data_dir))


def broken_links_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links that lead visitors to missing pages, with how many followed them and when last."""
    requests = L.typed_log_table(L.parse_access_log(access_lines(spark, data_dir)))
    missed = requests.where((F.col("status_code") == "404") & ~F.col("site").isin("", "-"))
    per_client = missed.groupBy("site", "path", "ip").agg(F.count("*").alias("n"), F.max("access_ts").alias("last"))
    return per_client.groupBy("site", "path").agg(F.sum("n").alias("hits"), F.count("*").alias("clients"), F.max("last").alias("last_seen"))


def reshipped_lines_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Writes the log without lines shipped again, and returns what the copies add to each client's traffic.

    The written table has ``line_id``, ``source`` and ``line`` of each original, and how often it was
    ``shipped``. A line decides its client and size, so the report needs only that table.
    """
    path = out or new_output_dir(spark, "log-without-copies")
    first = F.min(F.struct("line_id", "source")).alias("first")
    originals = access_lines(spark, data_dir).groupBy("line").agg(first, F.count("*").alias("shipped"))
    originals.select("first.*", "line", "shipped").write.mode("errorifexists").parquet(path)
    stored = spark.read.schema("line_id long, source string, line string, shipped long").parquet(path)
    fields = positional_fields(F.col("line"))
    size, shipped = F.coalesce("response_size", F.lit(0)), F.col("shipped")
    lines = stored.select(fields["ip"].alias("ip"), fields["response_size"].alias("response_size"), "shipped")
    return lines.where("ip IS NOT NULL").groupBy("ip").agg(
        F.sum(shipped).alias("hits"),
        F.sum(shipped - 1).alias("extra_hits"),
        F.sum(size * shipped).alias("total_bytes"),
        F.sum(size * (shipped - 1)).alias("extra_bytes"),
    )


# --- the same answers in SQL (DuckDB dialect) --------------------------------------------------

_VISITS_SQL = LOG_FIELDS_SQL + r"""
, timed AS (
  SELECT *, string_split(rtrim(line, ' '), ' ')[4] || ' ' || string_split(rtrim(line, ' '), ' ')[5] AS quoted FROM fields
), requests AS (
  SELECT line_id, ip, path, response_size, request_method, status_code,
         CASE WHEN regexp_full_match(quoted,
                '\[[0-9]{2}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}\]')
              THEN try_strptime(quoted, '[%d/%b/%Y:%H:%M:%S %z]') END AS moment
  FROM timed
), ordered AS (
  SELECT *, lag(moment) OVER w AS before, lag(path) OVER w AS from_path
  FROM requests WHERE ip IS NOT NULL AND moment IS NOT NULL WINDOW w AS (PARTITION BY ip ORDER BY moment, line_id)
), marked AS (
  SELECT *, before IS NULL OR moment > before + INTERVAL 30 MINUTE AS begins FROM ordered
)
"""

CLIENT_SESSIONS_SQL = _VISITS_SQL + """
SELECT ip, min(moment) AS session_start, max(moment) AS session_end, count(*) AS hits,
       CAST(coalesce(sum(response_size), 0) AS BIGINT) AS total_bytes,
       list(path ORDER BY moment, line_id)[1] AS entry_path, list(path ORDER BY moment, line_id)[-1] AS exit_path
FROM (SELECT *, sum(CAST(begins AS INTEGER)) OVER (PARTITION BY ip ORDER BY moment, line_id) AS visit FROM marked)
GROUP BY ip, visit
"""

PEAK_VISITS_SQL = f"""
WITH visits AS ({CLIENT_SESSIONS_SQL})
, spans AS (SELECT *, epoch(session_start)::BIGINT AS first, epoch(session_end)::BIGINT AS last FROM visits)
, hours AS (SELECT DISTINCT unnest(range(first // 3600, last // 3600 + 1)) * 3600 AS hour FROM spans)
, moments AS (SELECT hour, hour AS moment FROM hours UNION SELECT first // 3600 * 3600, first FROM spans)
, counted AS (
  SELECT hour, moment, count(*) AS visits FROM moments JOIN spans ON first <= moment AND last >= moment GROUP BY ALL
)
SELECT to_timestamp(hour) AS hour_start, max(visits) AS peak_visits, to_timestamp(arg_max(moment, (visits, -moment))) AS peak_at
FROM counted GROUP BY hour
"""

CACHE_SAVINGS_SQL = _VISITS_SQL + """
, gets AS (
  SELECT path, status_code, last_value(CASE WHEN status_code = '200' THEN response_size END IGNORE NULLS) OVER (
           PARTITION BY path ORDER BY moment, line_id ROWS UNBOUNDED PRECEDING) AS price
  FROM requests WHERE path IS NOT NULL AND moment IS NOT NULL AND upper(request_method) = 'GET'
)
SELECT path, count(*) AS not_modified, count(*) FILTER (WHERE price IS NULL) AS unpriced, CAST(coalesce(sum(price), 0) AS BIGINT) AS saved_bytes
FROM gets WHERE status_code = '304' GROUP BY path
"""

NAVIGATION_FLOWS_SQL = _VISITS_SQL + """
SELECT from_path, path AS to_path, count(*) AS moves, count(DISTINCT ip) AS clients
FROM marked WHERE NOT begins AND from_path IS NOT NULL AND path IS NOT NULL GROUP BY ALL
"""

CLIENT_RETENTION_SQL = LOG_FIELDS_SQL + """
, seen AS (SELECT DISTINCT ip, CAST(date_trunc('month', log_date) AS DATE) AS month FROM fields WHERE ip IS NOT NULL AND log_date IS NOT NULL)
, cohorts AS (SELECT ip, month, min(month) OVER (PARTITION BY ip) AS cohort_month FROM seen)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_later, count(*) AS clients
FROM cohorts GROUP BY ALL
"""

BROKEN_LINKS_SQL = "SELECT site, path, count(*) AS hits, count(DISTINCT ip) AS clients, max(access_ts) AS last_seen FROM (" + (
    PARSE_LOG_TABLE_SQL + ") WHERE status_code = '404' AND site NOT IN ('', '-') GROUP BY site, path"
)

RESHIPPED_LINES_SQL = LOG_FIELDS_SQL + """
, numbered AS (SELECT *, row_number() OVER (PARTITION BY line ORDER BY line_id) > 1 AS copied FROM fields)
SELECT ip, count(*) AS hits, count(*) FILTER (WHERE copied) AS extra_hits,
       CAST(coalesce(sum(response_size), 0) AS BIGINT) AS total_bytes,
       CAST(coalesce(sum(response_size) FILTER (WHERE copied), 0) AS BIGINT) AS extra_bytes
FROM numbered WHERE ip IS NOT NULL GROUP BY ip
"""
