"""Log tables: positional fields, the strict parser, its rejects, and the cleaning steps.

All of these are narrow transformations (projections and filters): each runs in the scan
stage, with no shuffle, so they scale linearly with the number of input files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logscope.functions.logfields import (
    STRICT_FIELDS,
    STRICT_RECORD,
    fields_from_relaid,
    is_strict_record,
    positional_fields,
    reject_reason,
    relaid_record,
    repaired_line,
    strict_fields,
)
from logscope.functions.values import access_instant, access_time, browser_token, clean_size, strict_size

POSITIONAL_COLUMNS = ("ip", "log_date", "method", "request_method", "path", "status_code", "response_size")


def split_log_fields(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Every line with its positional fields (see :func:`positional_fields`).

    ``keep`` names input columns passed through in front (ids, the source file).
    """
    fields = positional_fields(F.col(line_col))
    return lines.select(*[F.col(c) for c in keep], *[fields[c].alias(c) for c in POSITIONAL_COLUMNS])


def parse_access_log(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Lines that match the strict grammar, with their ten fields as captured text.

    Each backslash-quote pair is deleted before matching; the record must start the line
    and any text after it is ignored. Lines that fail are dropped (see :func:`rejected_lines`).
    """
    repaired = repaired_line(F.col(line_col))
    # A one-element generator evaluates the pattern once per line, and the acceptance test
    # reads its output. (A filter on a projected column would be pushed below the projection
    # with the pattern copied into it, running the pattern twice per accepted line.)
    matched = lines.select(
        *[F.col(c) for c in keep],
        F.inline(F.array(F.struct(relaid_record(repaired).alias("_relaid"), repaired.alias("_repaired")))),
    )
    fields = fields_from_relaid(F.col("_relaid"))
    return matched.where(F.col("_relaid") != F.col("_repaired")).select(
        *[F.col(c) for c in keep], *[fields[c].alias(c) for c in STRICT_FIELDS]
    )


def rejected_lines(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """The lines :func:`parse_access_log` drops, unchanged, with the first reason that fits.

    Together with the accepted lines they cover every input row exactly once.
    """
    line = F.col(line_col)
    return lines.where(~is_strict_record(line)).select(
        *[F.col(c) for c in keep], line.alias("line"), reject_reason(line).alias("reason")
    )


def extract_log_records(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Every strict record found anywhere in each line, one row per record.

    Doubled quotes are first collapsed to one (which can destroy an empty quoted field;
    that is intended), backslash-quote pairs are left alone, and records are found left
    to right without overlap. ``match_no`` numbers the records of a line from 1.
    """
    text = F.replace(F.col(line_col), F.lit('""'), F.lit('"'))
    found = lines.select(
        *[F.col(c) for c in keep],
        F.posexplode(F.regexp_extract_all(text, F.lit("(?s)" + STRICT_RECORD), 0)).alias("pos", "record"),
    )
    fields = strict_fields(F.col("record"))
    return found.select(
        *[F.col(c) for c in keep],
        (F.col("pos") + 1).cast("int").alias("match_no"),
        *[fields[c].alias(c) for c in STRICT_FIELDS],
    )


def add_browser(df: DataFrame, col: str = "user_agent", out: str = "web_browser") -> DataFrame:
    """Adds the browser token of the user agent (see :func:`browser_token`)."""
    return df.withColumn(out, browser_token(F.col(col)))


def clean_response_size(df: DataFrame, col: str = "response_size") -> DataFrame:
    """Replaces the text size by a bigint; missing, ``-`` and junk become 0."""
    return df.withColumn(col, clean_size(F.col(col)))


def cast_response_size(df: DataFrame, col: str = "response_size") -> DataFrame:
    """Replaces the text size by a bigint; any value that does not convert fails the job."""
    return df.withColumn(col, strict_size(F.col(col), col))


def parse_access_date(df: DataFrame, col: str = "access_date") -> DataFrame:
    """Adds ``access_ts``, ``utc_offset`` and ``log_date`` parsed from the request time text."""
    parsed = access_time(F.col(col))
    return df.withColumns(parsed)


def clean_logs(df: DataFrame) -> DataFrame:
    """Types an exported log table: size as a bigint (junk becomes 0), time as an instant.

    Every row and every other column passes through unchanged, in one narrow stage.
    """
    out = []
    for name in df.columns:
        if name == "response_size":
            out.append(clean_size(F.col(name)).alias(name))
        elif name == "access_date":
            out.append(access_time(F.col(name))["access_ts"].alias(name))
        else:
            out.append(F.col(name))
    return df.select(*out)


def typed_log_table(parsed: DataFrame) -> DataFrame:
    """The strict parser's rows typed for analysis.

    Size as a bigint (``-`` becomes 0), time as instant, offset and local day, plus the
    browser token of the agent.
    """
    keep = [c for c in parsed.columns if c not in STRICT_FIELDS]
    # the instant has a projection of its own: offset and day ask for it, too
    timed = parsed.withColumn("access_ts", access_instant(F.col("access_date")))
    when = access_time(F.col("access_date"), F.col("access_ts"))
    return timed.select(
        *[F.col(c) for c in keep],
        "ip",
        when["access_ts"].alias("access_ts"),
        when["utc_offset"].alias("utc_offset"),
        when["log_date"].alias("log_date"),
        "method",
        "path",
        "protocol",
        "status_code",
        clean_size(F.col("response_size")).alias("response_size"),
        "site",
        "user_agent",
        "other",
        browser_token(F.col("user_agent")).alias("web_browser"),
    )


def table_size(df: DataFrame) -> DataFrame:
    """One row: rows, columns and cells (rows times columns, nulls and repeats included)."""
    n_columns = len(df.columns)
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        "n_rows",
        F.lit(n_columns).cast("int").alias("n_columns"),
        (F.col("n_rows") * F.lit(n_columns)).cast("bigint").alias("n_cells"),
    )


def agent_extract(export: DataFrame) -> DataFrame:
    """Who requested with which method and agent, from a table with the export column names."""
    return export.select("IPAddress", "DateTime", "HttpMethod", "UserAgent")


def size_extract(export: DataFrame) -> DataFrame:
    """Each request's client, time and size, the size converted strictly (junk fails the job).

    The conversion sits in a filter as well as in the projection, so column pruning can
    never skip it even when the size is not read later.
    """
    sized = export.withColumn("ResponseSize", strict_size(F.col("ResponseSize"), "ResponseSize"))
    return sized.where(F.col("ResponseSize").isNotNull()).select("IPAddress", "DateTime", "ResponseSize")


def disguised_lines(lines: DataFrame, secret: str) -> DataFrame:
    """``line_id, source, line`` with each line's client and user replaced, all else as it was.

    A client has the same alias in every line and run with the same ``secret``: an address-like one
    if it looks like an IPv4 address, else one that begins with ``h``. Who knows the secret can find
    the client of an alias by trying addresses, so keep it apart from the log. Empty clients stay,
    as do users that are absent, empty or ``-``. Null lines stay null.
    """
    # each step is a projection of its own, so that a line is cut and hashed once, not once per use
    cut = lines.select("line_id", "source", "line", F.regexp_replace("line", "\r\\z", "").alias("_text"))
    cut = cut.withColumn("_tokens", F.split("_text", " ", 4)).withColumn("_client", F.get("_tokens", F.lit(0)))
    digest = F.sha2(F.concat(F.lit(secret), F.col("_client")).cast("binary"), 256)
    hashed = cut.withColumn("_digest", digest)
    numbers = F.concat_ws(".", *(F.conv(F.substring("_digest", first, 4), 16, 10) for first in (1, 5, 9, 13)))
    client, user = F.col("_client"), F.get("_tokens", F.lit(2))
    prefix = F.when(client.rlike(r"^[0-9]+(\.[0-9]+){3}\z"), "").otherwise("h")
    alias = F.when(client == "", "").otherwise(F.concat(prefix, numbers))
    shown = F.when(user.isin("", "-"), user).otherwise(F.when(user.isNotNull(), "user"))
    ending = F.substring("line", F.length("_text") + 1, F.lit(1))
    line = F.concat(F.concat_ws(" ", alias, F.get("_tokens", F.lit(1)), shown, F.get("_tokens", F.lit(3))), ending)
    return hashed.select("line_id", "source", F.when(F.col("line").isNotNull(), line).alias("line"))
