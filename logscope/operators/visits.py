"""Visits: a client's requests without a pause of more than half an hour.

One client may write a large share of the log, so its requests are never ordered in one task.
They are split by time first, into parts of visits; the parts, at most two or three an hour, are
then joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logscope.functions.logfields import positional_fields, positional_tokens
from logscope.functions.values import access_time

#: Seconds between two requests after which a new visit begins.
PAUSE = 1800


def timed_requests(lines: DataFrame) -> DataFrame:
    """``line_id, at`` and the fields that say who asked for what of every line with a time."""
    # One-element generators split each line and read its time once; the filter on a projected
    # column would do both again.
    split = lines.select("line_id", "line", _once(positional_tokens(F.col("line")), "tokens"))
    tokens = F.col("tokens")
    quoted = split.select("*", _once(F.concat(F.get(tokens, 3), F.lit(" "), F.get(tokens, 4)), "quoted"))
    inner = F.when(F.col("quoted").startswith("[") & F.col("quoted").endswith("]"), F.expr("substr(quoted, 2, length(quoted) - 2)"))
    timed = quoted.select("line_id", "line", "tokens", _once(access_time(inner)["access_ts"], "at")).where("at IS NOT NULL")
    fields = positional_fields(F.col("line"), tokens)
    names = ("ip", "path", "response_size", "request_method", "status_code")
    return timed.select("line_id", "at", *(fields[name].alias(name) for name in names))


def _once(value: Column, name: str) -> Column:
    """``value`` as a generated column, which later steps read instead of computing it anew."""
    return F.inline(F.array(F.struct(value.alias(name))))


def client_requests(lines: DataFrame) -> DataFrame:
    """``line_id, ip, at, path, response_size`` of every line with a client and a time."""
    return timed_requests(lines).where("ip IS NOT NULL").select("line_id", "ip", "at", "path", "response_size")


def _begins(start: Column, previous_end: Column, pause: int) -> Column:
    """Whether a visit begins: nothing came before, or the pause was too long."""
    return F.coalesce(start.cast("long") - previous_end.cast("long") > pause, F.lit(True))


def _in_hours(requests: DataFrame, pause: int) -> DataFrame:
    """The requests with their hour, their part of a visit there, and the path asked for before in that part."""
    order = Window.partitionBy("ip", "hour").orderBy("at", "line_id")
    rows = requests.withColumn("hour", F.date_trunc("hour", "at"))
    rows = rows.withColumns({"begins": _begins(F.col("at"), F.lag("at").over(order), pause), "from_path": F.lag("path").over(order)})
    return rows.withColumn("part", F.sum(F.col("begins").cast("int")).over(order))


def _parts(rows: DataFrame, pause: int, *keys: str) -> DataFrame:
    """One row per part of a visit, with whether it begins one and where the client was before.

    Rows of one client that are alike in ``keys`` are a part.
    """
    place = F.struct("at", "line_id")
    parts = rows.groupBy("ip", *keys).agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.count("*").alias("hits"), F.sum("response_size").alias("bytes"),
        F.min_by("path", place).alias("entry"), F.max_by("path", place).alias("exit"),
    )
    order = Window.partitionBy("ip").orderBy("first")
    return parts.withColumns({"begins": _begins(F.col("first"), F.lag("last").over(order), pause), "from_path": F.lag("exit").over(order)})


def client_sessions(requests: DataFrame, pause: int = PAUSE) -> DataFrame:
    """One row per visit: when it began and ended, requests, bytes, and the first and last path.

    No two requests within a span as long as the pause are parted by one. So the requests of each
    such span are summed up, without putting them in order, and only the sums are ordered.
    """
    spans = requests.withColumn("span", F.floor(F.col("at").cast("long") / (pause + 1)))
    upto = Window.partitionBy("ip").orderBy("first")
    parts = _parts(spans, pause, "span").withColumn("visit", F.sum(F.col("begins").cast("int")).over(upto))
    return parts.groupBy("ip", "visit").agg(
        F.min("first").alias("session_start"),
        F.max("last").alias("session_end"),
        F.sum("hits").alias("hits"),
        F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("total_bytes"),
        F.min_by("entry", "first").alias("entry_path"),
        F.max_by("exit", "first").alias("exit_path"),
    ).drop("visit")


def visit_pieces(requests: DataFrame, pause: int = PAUSE) -> DataFrame:
    """The visits of :func:`client_sessions`, cut at full hours, with the ids of their first and last lines.

    Pieces from different sets of requests can be put together by :func:`joined_visits`.
    """
    place = F.struct("at", "line_id")
    return _in_hours(requests, pause).groupBy("ip", "hour", "part").agg(
        F.min("at").alias("session_start"),
        F.max("at").alias("session_end"),
        F.count("*").alias("hits"),
        F.coalesce(F.sum("response_size"), F.lit(0)).cast("bigint").alias("total_bytes"),
        F.min_by("path", place).alias("entry_path"),
        F.max_by("path", place).alias("exit_path"),
        F.min(place)["line_id"].alias("first_id"),
        F.max(place)["line_id"].alias("last_id"),
    ).drop("hour", "part")


def joined_visits(pieces: DataFrame, pause: int = PAUSE) -> DataFrame:
    """Visits from pieces that may overlap or lie in each other; the result can be joined with more pieces."""
    order = Window.partitionBy("ip").orderBy("session_start", "session_end")
    until = F.max("session_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    marked = pieces.withColumn("begins", _begins(F.col("session_start"), until, pause).cast("int"))
    numbered = marked.withColumn("visit", F.sum("begins").over(order))
    first, last = F.struct("session_start", "first_id"), F.struct("session_end", "last_id")
    return numbered.groupBy("ip", "visit").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("hits").alias("hits"),
        F.sum("total_bytes").alias("total_bytes"),
        F.min_by("entry_path", first).alias("entry_path"),
        F.max_by("exit_path", last).alias("exit_path"),
        F.min(first)["first_id"].alias("first_id"),
        F.max(last)["last_id"].alias("last_id"),
    ).drop("visit")


def peak_visits(visits: DataFrame) -> DataFrame:
    """For each hour (UTC) with an open visit, the most visits open at once, and when that was first so.

    A visit counts in every hour that it touches. Beginnings and ends are added up per second
    first, so the busiest hour has 3,600 rows to put in order.
    """
    seconds = visits.select(F.unix_timestamp("session_start").alias("start"), F.unix_timestamp("session_end").alias("end"))
    # one row per hour, and one more for the end: a union would need all visits twice
    hours = seconds.withColumn("hour", F.explode(F.expr("sequence(start div 3600, end div 3600 + 1)")))
    ended = F.col("hour") * 3600 > F.col("end")
    changes = hours.select(
        F.when(ended, F.col("hour") - 1).otherwise(F.col("hour")).alias("hour"),
        F.when(ended, F.col("end")).otherwise(F.greatest("start", F.col("hour") * 3600)).alias("second"),
        F.when(ended, 0).otherwise(1).alias("opened"), F.when(ended, 1).otherwise(0).alias("closed"),
    ).groupBy("hour", "second").agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
    order = Window.partitionBy("hour").orderBy("second")
    gone = F.sum("closed").over(order.rowsBetween(Window.unboundedPreceding, -1))  # open until the end of their last second
    there = changes.withColumn("visits", F.sum("opened").over(order) - F.coalesce(gone, F.lit(0)))
    peak = F.max(F.struct("visits", (-F.col("second")).alias("before")))
    return there.groupBy("hour").agg(peak.alias("peak")).select(
        F.timestamp_seconds(F.col("hour") * 3600).alias("hour_start"),
        F.col("peak.visits").alias("peak_visits"),
        F.timestamp_seconds(-F.col("peak.before")).alias("peak_at"),
    )


def navigation_flows(requests: DataFrame, pause: int = PAUSE) -> DataFrame:
    """How often clients went from one path straight to another within a visit."""
    rows = _in_hours(requests, pause)
    inside = rows.where("NOT begins").select("ip", "from_path", F.col("path").alias("to_path"))
    across = _parts(rows, pause, "hour", "part").where("NOT begins").select("ip", "from_path", F.col("entry").alias("to_path"))
    moves = inside.unionAll(across).dropna(subset=["from_path", "to_path"])
    per_client = moves.groupBy("from_path", "to_path", "ip").agg(F.count("*").alias("n"))
    return per_client.groupBy("from_path", "to_path").agg(F.sum("n").alias("moves"), F.count("*").alias("clients"))


def client_retention(fields: DataFrame) -> DataFrame:
    """By month of first visit, the clients seen again so many months later."""
    seen = fields.where("ip IS NOT NULL AND log_date IS NOT NULL").select("ip", F.trunc("log_date", "month").alias("month"))
    clients = seen.groupBy("ip").agg(F.collect_set("month").alias("months"))  # as many values as the log has months
    visits = clients.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    later = F.months_between("month", "cohort_month").cast("int")
    return visits.groupBy("cohort_month", later.alias("months_later")).agg(F.count("*").alias("clients"))
