"""Jobs over the raw access log (``access_lines``): the traffic questions and daily reports.

Each job takes ``(spark, data_dir)`` plus its parameters. Jobs whose answer is a
key/value file write ``key<TAB>value`` text to a fresh folder below the shared work
folder (or ``out``), refusing an existing one, and return the rows they wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logscope.operators import anomalies as A
from logscope.operators import logs as L
from logscope.operators import sketches
from logscope.operators import traffic as T
from logscope.plans.common import access_lines, log_fields, write_and_return_totals
from logscope.session import new_output_dir

SCANNER_CLIENT = "203.0.113.77"


# --- ten traffic questions, each writing key<TAB>value text --------------------------------


def smilies_hits_job(spark: SparkSession, data_dir: str, directory: str = "/images/smilies",
                     out: str | None = None) -> DataFrame:
    """GET and HEAD requests under a directory, matched on the whole lower-cased line."""
    lines = access_lines(spark, data_dir)
    return write_and_return_totals(T.directory_hits(lines, directory), "directory", "hits", "smilies-hits", out)


def client_hits_job(spark: SparkSession, data_dir: str, client: str = SCANNER_CLIENT, out: str | None = None) -> DataFrame:
    """Lines whose first space-separated field is exactly ``client``."""
    return write_and_return_totals(T.client_hits(log_fields(spark, data_dir), client), "ip", "hits", "client-hits", out)


def method_counts_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Lines per method token as written (case-sensitive)."""
    return write_and_return_totals(T.method_counts(log_fields(spark, data_dir)), "method", "hits", "method-counts", out)


def most_hit_path_job(spark: SparkSession, data_dir: str, k: int = 1, out: str | None = None) -> DataFrame:
    """The most requested path (ties to the smaller path)."""
    best = T.most_hit_paths(log_fields(spark, data_dir), k).select("path", "hits")
    return write_and_return_totals(best, "path", "hits", "most-hit-path", out,
                                   order_by=[F.desc("hits"), F.asc("path")])


def most_frequent_client_job(spark: SparkSession, data_dir: str, k: int = 1, out: str | None = None) -> DataFrame:
    """The client with the most lines (ties to the smaller client)."""
    best = T.most_frequent_clients(log_fields(spark, data_dir), k).select("ip", "hits")
    return write_and_return_totals(best, "ip", "hits", "most-frequent-client", out,
                                   order_by=[F.desc("hits"), F.asc("ip")])


def post_requests_job(spark: SparkSession, data_dir: str, method: str = "POST", out: str | None = None) -> DataFrame:
    """Requests whose quoted request starts with ``method``, ignoring case."""
    return write_and_return_totals(T.method_hits(log_fields(spark, data_dir), method), "method", "hits",
                                   "method-hits", out)


def not_found_count_job(spark: SparkSession, data_dir: str, status: str = "404", out: str | None = None) -> DataFrame:
    """Lines whose ninth space-separated token is ``status``."""
    return write_and_return_totals(T.status_hits(log_fields(spark, data_dir), status), "status_code", "hits",
                                   "status-hits", out)


def bytes_on_date_job(spark: SparkSession, data_dir: str, day: dt.date = dt.date(2020, 12, 19),
                      out: str | None = None) -> DataFrame:
    """Bytes served on one local day (the day written in the log, offset ignored)."""
    return write_and_return_totals(T.bytes_on_date(log_fields(spark, data_dir), day), "log_date", "total_bytes",
                                   "bytes-on-date", out)


def bytes_200_on_date_job(spark: SparkSession, data_dir: str, day: dt.date = dt.date(2022, 1, 16),
                          status: str = "200", out: str | None = None) -> DataFrame:
    """Bytes of the requests with one status (200 by default) on one local day."""
    return write_and_return_totals(T.bytes_on_date_with_status(log_fields(spark, data_dir), day, status), "log_date",
                                   "total_bytes", "bytes-status-on-date", out)


def bytes_per_client_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Bytes per client, written in client order."""
    return write_and_return_totals(T.bytes_per_client(log_fields(spark, data_dir)), "ip", "total_bytes",
                                   "bytes-per-client", out)


def top_clients_by_bytes(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The three clients with the most bytes, straight from the raw log in one plan.

    Per-client sums feed the top-k without an intermediate file; equal totals collapse to
    the greatest client, as when per-client totals are re-summed and ranked.
    """
    totals = T.bytes_per_client(log_fields(spark, data_dir))
    return T.top_clients_by_bytes(totals, k, collapse_ties=True)


# --- field tables ----------------------------------------------------------------------


def split_log_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw line split into positional fields."""
    return log_fields(spark, data_dir)


def partitioned_log_write(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Writes the positional fields partitioned by local day and returns the table read back.

    A one-day question over this table reads only that day's folder (partition pruning);
    lines without a day go to the null partition.
    """
    path = out or new_output_dir(spark, "log-fields-by-day")
    fields = log_fields(spark, data_dir)
    # Rebalancing on the day sends each day to few tasks (few files per day folder), and
    # adaptive execution splits a day too large for one task instead of skewing the write.
    fields.hint("rebalance", "log_date").write.mode("errorifexists").partitionBy("log_date").parquet(path)
    back = spark.read.schema(fields.schema).parquet(path)
    return back.select(*fields.columns)


# --- everyday reports ---------------------------------------------------------------------


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.status_counts(log_fields(spark, data_dir))


def hits_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.hits_per_day(log_fields(spark, data_dir))


def bytes_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.bytes_per_day(log_fields(spark, data_dir))


def daily_traffic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.daily_traffic_summary(log_fields(spark, data_dir))


def hourly_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.hourly_hits(log_fields(spark, data_dir, with_hour=True))


def traffic_anomaly_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours with far more or fewer lines than the same hour of earlier weeks, and outages."""
    return A.traffic_anomalies(A.every_hour(hourly_hits(spark, data_dir)))


def client_hits_all(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.client_hits_all(log_fields(spark, data_dir))


def client_status_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.client_status_profile(log_fields(spark, data_dir))


def response_size_stats_per_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.response_size_stats(log_fields(spark, data_dir))


def bytes_per_client_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.bytes_per_client_per_day(log_fields(spark, data_dir))


def bytes_per_path_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes served per path and local day (lines with a size), for bandwidth reports."""
    return T.bytes_per_path_per_day(log_fields(spark, data_dir))


def method_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.method_status_counts(log_fields(spark, data_dir))


def top_paths_k(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    return T.most_hit_paths(log_fields(spark, data_dir), k)


def top_clients_by_hits_k(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    return T.most_frequent_clients(log_fields(spark, data_dir), k)


def top_not_found_paths(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    return T.top_not_found_paths(log_fields(spark, data_dir), k)


def top_paths_per_day(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    return T.top_paths_per_day(log_fields(spark, data_dir), k)


# --- approximate answers ------------------------------------------------------------------


def approx_distinct_clients_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    fields = log_fields(spark, data_dir).where(F.col("log_date").isNotNull())
    return sketches.approx_distinct(fields, "ip", ["log_date"], out="est_clients")


def approx_distinct_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_distinct(log_fields(spark, data_dir), "path", out="est_paths")


def approx_size_percentiles_per_status(spark: SparkSession, data_dir: str) -> DataFrame:
    fields = log_fields(spark, data_dir).where(F.col("status_code").isNotNull())
    q = sketches.approx_percentiles(fields, "response_size", ["status_code"], {"p50": 0.5, "p95": 0.95, "p99": 0.99})
    return q.select("status_code", F.col("n").alias("n_sized"), "p50", "p95", "p99")


def approx_top_paths(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    # 16,384 tracked paths bound the error by about 2e-4 of the lines (the answer allows 1e-3)
    # while keeping each task's sketch small even with paths of a few thousand characters.
    return sketches.heavy_hitters(log_fields(spark, data_dir), "path", min_share, 16384, "path", "est_hits")


# --- strict parsing -----------------------------------------------------------------------


def parse_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.parse_access_log(access_lines(spark, data_dir))


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.rejected_lines(access_lines(spark, data_dir))


def reject_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict-parser rejects per log file and reason, to watch log quality."""
    rejects = L.rejected_lines(access_lines(spark, data_dir), keep=("source",))
    return rejects.groupBy("source", "reason").agg(F.count(F.lit(1)).alias("rejects"))


def extract_log_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.extract_log_records(access_lines(spark, data_dir))


def parse_log_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Strictly parsed, typed log table with the browser token.

    Writes the table as Parquet and again as text separated by U+2248 with a header,
    and returns the Parquet table read back.
    """
    from logscope.sources.delimited import ALMOST_EQUAL, write_delimited

    path = out or new_output_dir(spark, "typed-log")
    typed = L.typed_log_table(L.parse_access_log(access_lines(spark, data_dir)))
    typed.write.mode("errorifexists").parquet(f"{path}/table")
    table = spark.read.parquet(f"{path}/table")
    write_delimited(table, f"{path}/text", sep=ALMOST_EQUAL, mode="errorifexists")
    return table


def browser_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strictly parsed requests per browser token (null tokens form one row)."""
    typed = L.typed_log_table(L.parse_access_log(access_lines(spark, data_dir)))
    return typed.groupBy("web_browser").agg(F.count(F.lit(1)).alias("hits"))


def reject_report_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Every rejected line with its line number in the whole log (1..N in ``line_id`` order).

    The numbering pass carries only the id, and the text and reason of rejected lines,
    so accepted lines cost eight bytes each. Writes a text report: the line
    number, a space and the line, then a blank line.
    """
    from logscope.functions.logfields import is_strict_record, reject_reason
    from logscope.operators.numbering import dense_index
    from logscope.plans.common import materialize

    lines = access_lines(spark, data_dir)
    rejected = ~is_strict_record(F.col("line"))
    slim = lines.select(
        "line_id",
        F.when(rejected, F.col("line")).alias("line"),
        F.when(rejected, reject_reason(F.col("line"))).alias("reason"),
    )
    numbered = dense_index(slim, [F.col("line_id")], out="idx")
    report = materialize(
        numbered.where(F.col("reason").isNotNull()).select(
            (F.col("idx") + 1).alias("line_no"), "line", "reason"
        )
    )
    path = out or new_output_dir(spark, "reject-report")
    text = F.concat(F.col("line_no").cast("string"), F.lit(" "), F.col("line"), F.lit("\n"))
    report.orderBy("line_no").select(text.alias("value")).write.mode("errorifexists").text(path)
    return report


# Agent tokens of common scanning and scripting tools (matched without regard to case).
TOOL_AGENTS = "curl|wget|python-requests|go-http-client|dirbuster|nikto|sqlmap|zgrab|masscan|nmap|gobuster|wpscan"


def scanner_client_detection(spark: SparkSession, data_dir: str, min_hits: int = 50,
                             threshold: float = 0.6) -> DataFrame:
    """Scores every client for path-scanning behaviour and flags likely scanners.

    Per client, from one partial aggregation: lines, distinct paths, and the shares of
    not-found answers, HEAD requests and tool-like agents. A path scanner asks for many
    different paths that mostly do not exist, often with HEAD and a scripted agent:

    ``scanner_score = 0.4 * not_found_share + 0.2 * head_share + 0.2 * path_diversity
    + 0.2 * tool_agent_share``, and a client is flagged when it wrote at least
    ``min_hits`` lines and scores at least ``threshold``.
    """
    lines = access_lines(spark, data_dir)
    lines = lines.withColumn("_tool", F.lower(F.col("line")).rlike(f'" "[^"]*({TOOL_AGENTS})[^"]*"'))
    fields = L.split_log_fields(lines, keep=("line_id", "_tool")).where(F.col("ip").isNotNull())
    per_client = fields.groupBy("ip").agg(
        F.count(F.lit(1)).alias("hits"),
        F.countDistinct("path").alias("distinct_paths"),
        F.count_if(F.col("status_code") == "404").alias("_nf"),
        F.count_if(F.upper(F.col("request_method")) == "HEAD").alias("_head"),
        F.count_if(F.col("_tool")).alias("_tool_n"),
    )
    scored = per_client.select(
        "ip",
        "hits",
        "distinct_paths",
        (F.col("_nf") / F.col("hits")).alias("not_found_share"),
        (F.col("_head") / F.col("hits")).alias("head_share"),
        (F.col("distinct_paths") / F.col("hits")).alias("path_diversity"),
        (F.col("_tool_n") / F.col("hits")).alias("tool_agent_share"),
    )
    score = (
        0.4 * F.col("not_found_share")
        + 0.2 * F.col("head_share")
        + 0.2 * F.col("path_diversity")
        + 0.2 * F.col("tool_agent_share")
    )
    return scored.withColumn("scanner_score", score).withColumn(
        "is_scanner", (F.col("hits") >= min_hits) & (F.col("scanner_score") >= threshold)
    )


def write_totals_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Writes per-client byte totals as ``client<TAB>total`` lines in client order; returns the lines."""
    from logscope.sources.text import write_totals

    path = out or new_output_dir(spark, "client-totals")
    write_totals(T.bytes_per_client(log_fields(spark, data_dir)), path, "ip", "total_bytes")
    return spark.read.text(path).withColumnRenamed("value", "line")


# --- the same answers in SQL ------------------------------------------------------------------------
# The same questions stated in plain SQL (DuckDB dialect) over the tables registered as
# views under their names. The tests compare each job with its statement.

LOG_FIELDS_SQL = r"""
WITH split AS (
  SELECT line_id, line, source,
         string_split(rtrim(line, ' '), ' ') AS sp,
         CASE WHEN strpos(line, '"') > 0
              THEN string_split(regexp_extract(line, '^[^"]*"([^"]*)', 1), ' ') END AS rq
  FROM access_lines
), fields AS (
  SELECT line_id, line, source,
         sp[1] AS ip,
         CASE WHEN starts_with(sp[4], '[')
               AND regexp_full_match(substr(sp[4], 2, 11), '[0-9]{2}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}')
              THEN CAST(try_strptime(substr(sp[4], 2, 11), '%d/%b/%Y') AS DATE) END AS log_date,
         CASE WHEN starts_with(sp[6], '"') THEN substr(sp[6], 2) END AS method,
         rq[1] AS request_method,
         rq[2] AS path,
         sp[9] AS status_code,
         CASE WHEN regexp_full_match(sp[10], '[+-]?[0-9]+') THEN TRY_CAST(sp[10] AS BIGINT) END AS response_size,
         CASE WHEN regexp_full_match(substr(sp[4], 14, 2), '[0-9]{2}') AND CAST(substr(sp[4], 14, 2) AS INTEGER) <= 23
              THEN CAST(substr(sp[4], 14, 2) AS INTEGER) END AS hour
  FROM split
)
"""

SPLIT_LOG_FIELDS_SQL = LOG_FIELDS_SQL + """
SELECT line_id, ip, log_date, method, request_method, path, status_code, response_size FROM fields
"""

SMILIES_HITS_SQL = """
SELECT '/images/smilies' AS directory, count(*) AS hits
FROM access_lines
WHERE (contains(lower(line), 'get /images/smilies') OR contains(lower(line), 'head /images/smilies'))
  AND (contains(lower(line), '/images/smilies/') OR ends_with(lower(line), '/images/smilies'))
HAVING count(*) > 0
"""

CLIENT_HITS_SQL = LOG_FIELDS_SQL + """
SELECT ip, count(*) AS hits FROM fields WHERE ip = '203.0.113.77' GROUP BY ip
"""

METHOD_COUNTS_SQL = LOG_FIELDS_SQL + """
SELECT method, count(*) AS hits FROM fields WHERE method IS NOT NULL GROUP BY method
"""

MOST_HIT_PATH_SQL = LOG_FIELDS_SQL + """
SELECT path, count(*) AS hits FROM fields WHERE path IS NOT NULL GROUP BY path
ORDER BY hits DESC, path LIMIT 1
"""

MOST_FREQUENT_CLIENT_SQL = LOG_FIELDS_SQL + """
SELECT ip, count(*) AS hits FROM fields WHERE ip IS NOT NULL GROUP BY ip
ORDER BY hits DESC, ip LIMIT 1
"""

POST_REQUESTS_SQL = LOG_FIELDS_SQL + """
SELECT 'POST' AS method, count(*) AS hits FROM fields WHERE upper(request_method) = 'POST' HAVING count(*) > 0
"""

NOT_FOUND_COUNT_SQL = LOG_FIELDS_SQL + """
SELECT status_code, count(*) AS hits FROM fields WHERE status_code = '404' GROUP BY status_code
"""

BYTES_ON_DATE_SQL = LOG_FIELDS_SQL + """
SELECT log_date, CAST(sum(response_size) AS BIGINT) AS total_bytes FROM fields
WHERE log_date = DATE '2020-12-19' AND response_size IS NOT NULL GROUP BY log_date
"""

BYTES_200_ON_DATE_SQL = LOG_FIELDS_SQL + """
SELECT log_date, CAST(sum(response_size) AS BIGINT) AS total_bytes FROM fields
WHERE log_date = DATE '2022-01-16' AND status_code = '200' AND response_size IS NOT NULL GROUP BY log_date
"""

BYTES_PER_CLIENT_SQL = LOG_FIELDS_SQL + """
SELECT ip, CAST(sum(response_size) AS BIGINT) AS total_bytes FROM fields
WHERE ip IS NOT NULL AND response_size IS NOT NULL GROUP BY ip
"""

TOP_CLIENTS_BY_BYTES_SQL = LOG_FIELDS_SQL + """
, sums AS (
  SELECT ip, CAST(sum(response_size) AS BIGINT) AS total_bytes FROM fields
  WHERE ip IS NOT NULL AND response_size IS NOT NULL GROUP BY ip
)
SELECT max(ip) AS ip, total_bytes FROM sums GROUP BY total_bytes ORDER BY total_bytes DESC LIMIT 3
"""

STATUS_COUNTS_SQL = LOG_FIELDS_SQL + """
SELECT status_code, count(*) AS hits FROM fields WHERE status_code IS NOT NULL GROUP BY status_code
"""

HITS_PER_DAY_SQL = LOG_FIELDS_SQL + """
SELECT log_date, count(*) AS hits FROM fields WHERE log_date IS NOT NULL GROUP BY log_date
"""

BYTES_PER_DAY_SQL = LOG_FIELDS_SQL + """
SELECT log_date, CAST(sum(response_size) AS BIGINT) AS total_bytes FROM fields
WHERE log_date IS NOT NULL AND response_size IS NOT NULL GROUP BY log_date
"""

DAILY_TRAFFIC_SUMMARY_SQL = LOG_FIELDS_SQL + """
SELECT log_date, count(*) AS hits,
       CAST(coalesce(sum(response_size), 0) AS BIGINT) AS total_bytes,
       count(DISTINCT ip) AS distinct_clients,
       count(*) FILTER (WHERE status_code = '404') AS not_found,
       count(*) FILTER (WHERE upper(request_method) = 'POST') AS post_hits
FROM fields WHERE log_date IS NOT NULL GROUP BY log_date
"""

HOURLY_HITS_SQL = LOG_FIELDS_SQL + """
SELECT log_date, hour, count(*) AS hits FROM fields
WHERE log_date IS NOT NULL AND hour IS NOT NULL GROUP BY log_date, hour
"""

CLIENT_HITS_ALL_SQL = LOG_FIELDS_SQL + """
SELECT ip, count(*) AS hits FROM fields WHERE ip IS NOT NULL GROUP BY ip
"""

CLIENT_STATUS_PROFILE_SQL = LOG_FIELDS_SQL + """
SELECT ip, count(*) AS hits,
       count(*) FILTER (WHERE regexp_full_match(status_code, '2[0-9]{2}')) AS s2xx,
       count(*) FILTER (WHERE regexp_full_match(status_code, '3[0-9]{2}')) AS s3xx,
       count(*) FILTER (WHERE regexp_full_match(status_code, '4[0-9]{2}')) AS s4xx,
       count(*) FILTER (WHERE regexp_full_match(status_code, '5[0-9]{2}')) AS s5xx,
       count(*) FILTER (WHERE status_code IS NULL OR NOT regexp_full_match(status_code, '[2-5][0-9]{2}')) AS other
FROM fields WHERE ip IS NOT NULL GROUP BY ip
"""

RESPONSE_SIZE_STATS_SQL = LOG_FIELDS_SQL + """
SELECT status_code, count(*) AS n_sized, min(response_size) AS min_size, max(response_size) AS max_size,
       CAST(sum(response_size) AS BIGINT) AS total_bytes,
       CAST(sum(response_size) AS DOUBLE) / count(*) AS mean_size
FROM fields WHERE status_code IS NOT NULL AND response_size IS NOT NULL GROUP BY status_code
"""

BYTES_PER_CLIENT_PER_DAY_SQL = LOG_FIELDS_SQL + """
SELECT ip, log_date, count(*) AS hits, CAST(sum(response_size) AS BIGINT) AS total_bytes FROM fields
WHERE ip IS NOT NULL AND log_date IS NOT NULL AND response_size IS NOT NULL GROUP BY ip, log_date
"""

BYTES_PER_PATH_PER_DAY_SQL = LOG_FIELDS_SQL + """
SELECT path, log_date, count(*) AS hits, CAST(sum(response_size) AS BIGINT) AS total_bytes FROM fields
WHERE path IS NOT NULL AND log_date IS NOT NULL AND response_size IS NOT NULL GROUP BY path, log_date
"""

METHOD_STATUS_COUNTS_SQL = LOG_FIELDS_SQL + """
SELECT method, status_code, count(*) AS hits FROM fields
WHERE method IS NOT NULL AND status_code IS NOT NULL GROUP BY method, status_code
"""

TOP_PATHS_K_SQL = LOG_FIELDS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY hits DESC, path) AS INTEGER) AS rank, path, hits
FROM (SELECT path, count(*) AS hits FROM fields WHERE path IS NOT NULL GROUP BY path)
QUALIFY rank <= 20
"""

TOP_CLIENTS_BY_HITS_K_SQL = LOG_FIELDS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY hits DESC, ip) AS INTEGER) AS rank, ip, hits
FROM (SELECT ip, count(*) AS hits FROM fields WHERE ip IS NOT NULL GROUP BY ip)
QUALIFY rank <= 20
"""

TOP_NOT_FOUND_PATHS_SQL = LOG_FIELDS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY hits DESC, path) AS INTEGER) AS rank, path, hits
FROM (SELECT path, count(*) AS hits FROM fields WHERE status_code = '404' AND path IS NOT NULL GROUP BY path)
QUALIFY rank <= 20
"""

TOP_PATHS_PER_DAY_SQL = LOG_FIELDS_SQL + """
SELECT log_date, CAST(row_number() OVER (PARTITION BY log_date ORDER BY hits DESC, path) AS INTEGER) AS rank,
       path, hits
FROM (SELECT log_date, path, count(*) AS hits FROM fields
      WHERE log_date IS NOT NULL AND path IS NOT NULL GROUP BY log_date, path)
QUALIFY rank <= 3
"""

# The strict record grammar, and the repaired line it is matched against.
STRICT_SQL = r"""
WITH strict AS (
  SELECT line_id, line, source,
         regexp_matches(replace(line, '\"', ''),
           '(?s)^([0-9]+\.[0-9]+\.[0-9]+\.[0-9]+) - - \[([^\]]+)\] "([A-Za-z0-9_]+) (.*?) (HTTP/[0-9]\.[0-9])" ([0-9]{3}) ([0-9]+|-) "([^"]*)" "([^"]*)" "([^"]*)"') AS ok,
         regexp_extract(replace(line, '\"', ''),
           '(?s)^([0-9]+\.[0-9]+\.[0-9]+\.[0-9]+) - - \[([^\]]+)\] "([A-Za-z0-9_]+) (.*?) (HTTP/[0-9]\.[0-9])" ([0-9]{3}) ([0-9]+|-) "([^"]*)" "([^"]*)" "([^"]*)"',
           ['ip', 'access_date', 'method', 'path', 'protocol', 'status_code', 'response_size', 'site', 'user_agent', 'other']) AS f,
         CASE WHEN NOT regexp_matches(line, '^[^ ]+ [^ ]+ [^ ]+ \[') THEN 'malformed'
              WHEN NOT regexp_matches(line, '^[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+ ') THEN 'client'
              WHEN NOT regexp_matches(line, '^[^ ]+ - - \[') THEN 'user'
              WHEN contains(line, '\"') THEN 'escape'
              ELSE 'malformed' END AS reason
  FROM access_lines
)
"""

PARSE_ACCESS_LOG_SQL = STRICT_SQL + """
SELECT line_id, f.ip, f.access_date, f.method, f.path, f.protocol, f.status_code, f.response_size,
       f.site, f.user_agent, f.other
FROM strict WHERE ok
"""

REJECTED_LINES_SQL = STRICT_SQL + """
SELECT line_id, line, reason FROM strict WHERE NOT ok
"""

REJECT_REASON_COUNTS_SQL = STRICT_SQL + """
SELECT source, reason, count(*) AS rejects FROM strict WHERE NOT ok GROUP BY source, reason
"""

REJECT_REPORT_SQL = STRICT_SQL + """
, numbered AS (SELECT *, row_number() OVER (ORDER BY line_id) AS line_no FROM strict)
SELECT line_no, line, reason FROM numbered WHERE NOT ok
"""

EXTRACT_LOG_RECORDS_SQL = r"""
WITH found AS (
  SELECT line_id,
         regexp_extract_all(replace(line, '""', '"'),
           '(?s)([0-9]+\.[0-9]+\.[0-9]+\.[0-9]+) - - \[([^\]]+)\] "([A-Za-z0-9_]+) (.*?) (HTTP/[0-9]\.[0-9])" ([0-9]{3}) ([0-9]+|-) "([^"]*)" "([^"]*)" "([^"]*)"', 0) AS records
  FROM access_lines
), one AS (
  SELECT line_id, CAST(generate_subscripts(records, 1) AS INTEGER) AS match_no, unnest(records) AS record FROM found
), parts AS (
  SELECT line_id, match_no,
         regexp_extract(record,
           '(?s)^([0-9]+\.[0-9]+\.[0-9]+\.[0-9]+) - - \[([^\]]+)\] "([A-Za-z0-9_]+) (.*?) (HTTP/[0-9]\.[0-9])" ([0-9]{3}) ([0-9]+|-) "([^"]*)" "([^"]*)" "([^"]*)"',
           ['ip', 'access_date', 'method', 'path', 'protocol', 'status_code', 'response_size', 'site', 'user_agent', 'other']) AS f
  FROM one
)
SELECT line_id, match_no, f.ip, f.access_date, f.method, f.path, f.protocol, f.status_code, f.response_size,
       f.site, f.user_agent, f.other
FROM parts
"""

# Python's str.split() white space, for the browser token (see logscope.functions.values).
_WS_SQL = r"\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"

BROWSER_TOKEN_SQL = (
    "CASE WHEN regexp_extract(user_agent, '([^" + _WS_SQL + "]+)[" + _WS_SQL + "]*$', 1) <> '' "
    "THEN split_part(regexp_extract(user_agent, '([^" + _WS_SQL + "]+)[" + _WS_SQL + "]*$', 1), '/', 1) END"
)

PARSE_LOG_TABLE_SQL = STRICT_SQL + r"""
, typed AS (
  SELECT line_id, f.*,
         CASE WHEN regexp_full_match(f.access_date,
                '[0-9]{2}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}')
              THEN try_strptime(f.access_date, '%d/%b/%Y:%H:%M:%S %z') END AS ts
  FROM strict WHERE ok
)
SELECT line_id, ip, ts AS access_ts,
       CASE WHEN ts IS NOT NULL THEN right(access_date, 5) END AS utc_offset,
       CASE WHEN ts IS NOT NULL THEN CAST(strptime(substr(access_date, 1, 11), '%d/%b/%Y') AS DATE) END AS log_date,
       method, path, protocol, status_code,
       coalesce(TRY_CAST(response_size AS BIGINT), 0) AS response_size,
       site, user_agent, other,
       """ + BROWSER_TOKEN_SQL + """ AS web_browser
FROM typed
"""

BROWSER_TOKEN_COUNTS_SQL = (
    "SELECT web_browser, count(*) AS hits FROM (" + PARSE_LOG_TABLE_SQL + ") GROUP BY web_browser"
)

WRITE_TOTALS_SQL = BYTES_PER_CLIENT_SQL.replace(
    "SELECT ip, CAST(sum(response_size) AS BIGINT) AS total_bytes FROM fields",
    "SELECT ip || chr(9) || CAST(CAST(sum(response_size) AS BIGINT) AS VARCHAR) AS line FROM fields",
)
