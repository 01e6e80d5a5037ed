"""Traffic questions over positional log fields.

Every question is an exact aggregation keyed by a label, so Spark runs it as a partial
(map-side) aggregate, an exchange of at most one row per key per task, and a final
aggregate. A client that writes a third of the log therefore costs one partial row per
task, not a third of the shuffle. No match gives no row, never a zero.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logscope.operators.ranking import top_k, top_k_per_group


def _hits() -> F.Column:
    return F.count(F.lit(1)).alias("hits")


def _bytes(col: str = "response_size") -> F.Column:
    return F.sum(F.col(col)).cast("bigint").alias("total_bytes")


def directory_hits(lines: DataFrame, directory: str = "/images/smilies", line_col: str = "line") -> DataFrame:
    """GET and HEAD requests under a directory, matching the whole line without regard to case.

    The lower-cased line must contain ``get <dir>`` or ``head <dir>``, and also
    ``<dir>/`` or end with ``<dir>``; a referrer or agent can satisfy the test.
    """
    d = directory.lower()
    text = F.lower(F.col(line_col))
    requested = text.contains(f"get {d}") | text.contains(f"head {d}")
    under = text.contains(f"{d}/") | text.endswith(d)
    return lines.where(requested & under).groupBy(F.lit(d).alias("directory")).agg(_hits())


def client_hits(fields: DataFrame, ip: str) -> DataFrame:
    """Lines whose client field equals ``ip`` exactly."""
    return fields.where(F.col("ip") == F.lit(ip)).groupBy("ip").agg(_hits())


def client_hits_all(fields: DataFrame) -> DataFrame:
    """Lines per client, for every non-null client at once."""
    return fields.where(F.col("ip").isNotNull()).groupBy("ip").agg(_hits())


def method_counts(fields: DataFrame) -> DataFrame:
    """Lines per method token as written (``GET`` and ``get`` are different rows)."""
    return fields.where(F.col("method").isNotNull()).groupBy("method").agg(_hits())


def method_hits(fields: DataFrame, method: str = "POST") -> DataFrame:
    """Lines whose quoted request starts with ``method``, ignoring case."""
    m = method.upper()
    return (
        fields.where(F.upper(F.col("request_method")) == F.lit(m))
        .groupBy(F.lit(m).alias("method"))
        .agg(_hits())
    )


def status_hits(fields: DataFrame, status: str = "404") -> DataFrame:
    """Lines whose status token equals ``status`` as text."""
    return fields.where(F.col("status_code") == F.lit(status)).groupBy("status_code").agg(_hits())


def status_counts(fields: DataFrame) -> DataFrame:
    """Lines per status token as written."""
    return fields.where(F.col("status_code").isNotNull()).groupBy("status_code").agg(_hits())


def method_status_counts(fields: DataFrame) -> DataFrame:
    """Lines per (method token, status token), both non-null."""
    return (
        fields.where(F.col("method").isNotNull() & F.col("status_code").isNotNull())
        .groupBy("method", "status_code")
        .agg(_hits())
    )


def bytes_on_date(fields: DataFrame, day: _dt.date, status: str | None = None) -> DataFrame:
    """Bytes of the lines written on one local day (optionally with one status); null sizes skipped."""
    keep = (F.col("log_date") == F.lit(day)) & F.col("response_size").isNotNull()
    if status is not None:
        keep = keep & (F.col("status_code") == F.lit(status))
    return fields.where(keep).groupBy("log_date").agg(_bytes())


def bytes_on_date_with_status(fields: DataFrame, day: _dt.date, status: str = "200") -> DataFrame:
    """Bytes of the lines with one status token on one local day."""
    return bytes_on_date(fields, day, status)


def bytes_per_client(fields: DataFrame) -> DataFrame:
    """Bytes per client; a client whose sizes are all null is absent."""
    return (
        fields.where(F.col("ip").isNotNull() & F.col("response_size").isNotNull())
        .groupBy("ip")
        .agg(_bytes())
    )


def bytes_per_day(fields: DataFrame) -> DataFrame:
    """Bytes per local day, for every day at once."""
    return (
        fields.where(F.col("log_date").isNotNull() & F.col("response_size").isNotNull())
        .groupBy("log_date")
        .agg(_bytes())
    )


def bytes_per_client_per_day(fields: DataFrame) -> DataFrame:
    """Lines and bytes per (client, local day), counting lines that carry a size."""
    return (
        fields.where(F.col("ip").isNotNull() & F.col("log_date").isNotNull() & F.col("response_size").isNotNull())
        .groupBy("ip", "log_date")
        .agg(_hits(), _bytes())
    )


def bytes_per_path_per_day(fields: DataFrame) -> DataFrame:
    """Lines with a size and bytes per (path, local day): which files cost the most bandwidth."""
    return (
        fields.where(F.col("path").isNotNull() & F.col("log_date").isNotNull() & F.col("response_size").isNotNull())
        .groupBy("path", "log_date")
        .agg(_hits(), _bytes())
    )


def hits_per_day(fields: DataFrame) -> DataFrame:
    """Lines per local day."""
    return fields.where(F.col("log_date").isNotNull()).groupBy("log_date").agg(_hits())


def hourly_hits(fields: DataFrame) -> DataFrame:
    """Lines per local day and local hour; needs an ``hour`` column (see ``positional_hour``)."""
    return (
        fields.where(F.col("log_date").isNotNull() & F.col("hour").isNotNull())
        .groupBy("log_date", "hour")
        .agg(_hits())
    )


def daily_traffic_summary(fields: DataFrame) -> DataFrame:
    """One row per local day: lines, bytes, exact distinct clients, 404s and POST requests.

    The exact distinct count is planned as a second aggregation level keyed by
    (day, client), so no day's clients are ever gathered into one task.
    """
    return (
        fields.where(F.col("log_date").isNotNull())
        .groupBy("log_date")
        .agg(
            _hits(),
            F.coalesce(F.sum("response_size"), F.lit(0)).cast("bigint").alias("total_bytes"),
            F.countDistinct("ip").alias("distinct_clients"),
            F.count_if(F.col("status_code") == "404").alias("not_found"),
            F.count_if(F.upper(F.col("request_method")) == "POST").alias("post_hits"),
        )
    )


def response_size_stats(fields: DataFrame) -> DataFrame:
    """Per status token: lines with a size, and min, max, total and mean size."""
    return (
        fields.where(F.col("status_code").isNotNull() & F.col("response_size").isNotNull())
        .groupBy("status_code")
        .agg(
            F.count(F.lit(1)).alias("n_sized"),
            F.min("response_size").alias("min_size"),
            F.max("response_size").alias("max_size"),
            _bytes(),
        )
        .withColumn("mean_size", F.col("total_bytes") / F.col("n_sized"))
    )


def client_status_profile(fields: DataFrame) -> DataFrame:
    """Per client: lines, and lines per status class 2xx, 3xx, 4xx, 5xx and other."""
    status = F.col("status_code")
    valid = status.rlike(r"^[0-9]{3}\z")

    def klass(first: str) -> F.Column:
        return F.count_if(valid & status.startswith(first)).alias(f"s{first}xx")

    return (
        fields.where(F.col("ip").isNotNull())
        .groupBy("ip")
        .agg(_hits(), klass("2"), klass("3"), klass("4"), klass("5"))
        .withColumn("other", F.col("hits") - F.col("s2xx") - F.col("s3xx") - F.col("s4xx") - F.col("s5xx"))
    )


def most_hit_paths(fields: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` most requested paths; ties go to the smaller path (binary order)."""
    counts = fields.where(F.col("path").isNotNull()).groupBy("path").agg(_hits())
    return top_k(counts, k, [F.desc("hits"), F.asc("path")])


def most_frequent_clients(fields: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` clients with most lines; ties go to the smaller client (binary order)."""
    return top_k(client_hits_all(fields), k, [F.desc("hits"), F.asc("ip")])


def top_not_found_paths(fields: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` paths most often answered 404."""
    counts = (
        fields.where((F.col("status_code") == "404") & F.col("path").isNotNull())
        .groupBy("path")
        .agg(_hits())
    )
    return top_k(counts, k, [F.desc("hits"), F.asc("path")])


def top_paths_per_day(fields: DataFrame, k: int = 3) -> DataFrame:
    """For each local day the ``k`` most requested paths, ranked 1..k."""
    counts = (
        fields.where(F.col("log_date").isNotNull() & F.col("path").isNotNull())
        .groupBy("log_date", "path")
        .agg(_hits())
    )
    return top_k_per_group(counts, ["log_date"], k, [F.desc("hits"), F.asc("path")]).select(
        "log_date", "rank", "path", "hits"
    )


def top_clients_by_bytes(totals: DataFrame, k: int = 3, collapse_ties: bool = True) -> DataFrame:
    """The clients with the largest byte totals, after summing ``totals`` again per client.

    With ``collapse_ties`` (the default) the ``k`` largest *distinct* totals are kept,
    each reported with the greatest client that has it. Without it, an ordinary top-k by
    total descending, then client ascending, ranked 1..k.
    """
    sums = totals.groupBy("ip").agg(F.sum("total_bytes").cast("bigint").alias("total_bytes"))
    if collapse_ties:
        distinct_totals = sums.groupBy("total_bytes").agg(F.max("ip").alias("ip"))
        return top_k(distinct_totals, k, [F.desc("total_bytes")], rank_col=None).select("ip", "total_bytes")
    return top_k(sums, k, [F.desc("total_bytes"), F.asc("ip")]).select("rank", "ip", "total_bytes")


def cache_savings(requests: DataFrame) -> DataFrame:
    """Per path, the answers "not modified" and the bytes they saved: each the size last sent before it.

    ``requests`` has ``line_id, at, path, request_method, status_code, response_size``. A path may have
    a large share of all requests, so they are put in order minute by minute. What a minute leaves
    open is priced by the last size of an earlier one.
    """
    size = F.when(F.col("status_code") == "200", F.col("response_size"))
    asked = requests.where((F.upper("request_method") == "GET") & F.col("path").isNotNull())
    rows = asked.select("path", "at", "line_id", F.date_trunc("minute", "at").alias("minute"), size.alias("size"), (F.col("status_code") == "304").alias("saved"))
    rows = rows.where("saved OR size IS NOT NULL")
    order = Window.partitionBy("path", "minute").orderBy("at", "line_id")
    minutes = rows.withColumn("price", F.last("size", ignorenulls=True).over(order)).groupBy("path", "minute").agg(
        F.count_if("saved").alias("not_modified"),
        F.count_if(F.col("saved") & F.col("price").isNull()).alias("open"),
        F.coalesce(F.sum(F.when(F.col("saved"), F.col("price"))), F.lit(0)).alias("saved_bytes"),
        F.max_by("price", F.struct("at", "line_id")).alias("last_size"),
    )
    earlier = Window.partitionBy("path").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    priced = minutes.withColumn("price", F.last("last_size", ignorenulls=True).over(earlier))
    return priced.groupBy("path").agg(
        F.sum("not_modified").alias("not_modified"),
        F.sum(F.when(F.col("price").isNull(), F.col("open")).otherwise(0)).alias("unpriced"),
        F.sum(F.col("saved_bytes") + F.col("open") * F.coalesce("price", F.lit(0))).alias("saved_bytes"),
    ).where("not_modified > 0")
