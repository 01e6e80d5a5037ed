"""Column expressions that read a raw access-log line.

Two readers are provided because they accept different lines:

* the *positional* reader (:func:`positional_fields`) splits the line on single spaces
  and picks tokens by index. It keeps every line and yields null for an absent field;
  the traffic questions use it.
* the *strict* reader (:data:`STRICT_RECORD`, :func:`strict_fields`) matches the full
  combined-log grammar with a third quoted field and drops lines that do not match.

Everything here is a built-in Spark expression, so a whole log scan stays in one
whole-stage-codegen stage with no Python in the hot path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month abbreviations, as written in the log's dd/Mon/yyyy dates.
MONTHS = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"

# Spark's datetime parser ignores case in month names; the log's dates are case-exact,
# so every parse is guarded by one of these patterns first.
LOG_DAY_PATTERN = rf"^[0-9]{{2}}/({MONTHS})/[0-9]{{4}}\z"
LOG_TIME_PATTERN = rf"^[0-9]{{2}}/({MONTHS})/[0-9]{{4}}:[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}} [+-][0-9]{{4}}\z"
WHOLE_NUMBER_PATTERN = r"^[+-]?[0-9]+\z"

# The strict record grammar: IPv4 client, '- -', [time], "METHOD path HTTP/d.d", status,
# size or '-', then three quoted fields (referrer, agent, other). The path is the shortest
# text that lets the rest match and may hold any character, spaces included.
STRICT_RECORD = (
    r'([0-9]+\.[0-9]+\.[0-9]+\.[0-9]+) - - \[([^\]]+)\] "([A-Za-z0-9_]+) (.*?) '
    r'(HTTP/[0-9]\.[0-9])" ([0-9]{3}) ([0-9]+|-) "([^"]*)" "([^"]*)" "([^"]*)"'
)
STRICT_LINE = "(?s)^" + STRICT_RECORD

# Names of the ten text fields the strict grammar captures, in group order.
STRICT_FIELDS = (
    "ip",
    "access_date",
    "method",
    "path",
    "protocol",
    "status_code",
    "response_size",
    "site",
    "user_agent",
    "other",
)

# One regex pass re-lays a matched record as text whose separators cannot occur inside
# the fields they follow: eight fields that never hold '"' come first, joined by '"';
# then the time (never holds ']'), a ']', and last the path, which may hold anything.
_RELAID_ORDER = ("ip", "method", "protocol", "status_code", "response_size", "site", "user_agent", "other")
_RELAY = '"'.join("$" + str(STRICT_FIELDS.index(name) + 1) for name in _RELAID_ORDER) + '"$2]$4'


def _token(parts: Column, i: int) -> Column:
    return F.get(parts, i)


def log_day(text: Column) -> Column:
    """``dd/Mon/yyyy`` text as a date; null unless the text is exactly a real day."""
    return F.when(text.rlike(LOG_DAY_PATTERN), F.try_to_date(text, "dd/MMM/yyyy"))


def whole_number(text: Column) -> Column:
    """Text that is an optional sign and ASCII digits, as a bigint; null otherwise or out of range."""
    return F.when(text.rlike(WHOLE_NUMBER_PATTERN), text.try_cast("bigint"))


def positional_tokens(line: Column) -> Column:
    """The line without trailing spaces, split at single spaces; the eleventh token holds the rest."""
    return F.split(F.rtrim(line), " ", 11)


def positional_fields(line: Column, tokens: Column | None = None) -> dict[str, Column]:
    """The positional fields of one raw line.

    ``sp`` is the line with trailing spaces removed, split at each single space (empty
    tokens kept); ``rq`` is the text after the first double quote up to the next one (or
    the line end), split at single spaces. ``ip = sp[0]``, ``log_date`` from ``sp[3]``,
    ``method = sp[5]`` less its leading quote, ``request_method = rq[0]``,
    ``path = rq[1]``, ``status_code = sp[8]``, ``response_size = sp[9]`` as a number.
    Nothing is trimmed or case-folded; an absent token gives null. A space inside a path
    shifts the later tokens, and the questions built on these fields keep that shift.
    ``tokens`` are the line's :func:`positional_tokens`, if they are at hand.
    """
    sp = positional_tokens(line) if tokens is None else tokens
    sp3 = _token(sp, 3)
    sp5 = _token(sp, 5)
    quoted = F.regexp_extract(line, r'^[^"]*"([^"]*)', 1)
    rq = F.when(line.contains('"'), F.split(quoted, " ", -1))
    return {
        "ip": _token(sp, 0),
        "log_date": F.when(sp3.startswith("["), log_day(F.substring(sp3, 2, 11))),
        "method": F.when(sp5.startswith('"'), sp5.substr(F.lit(2), F.length(sp5))),
        "request_method": _token(rq, 0),
        "path": _token(rq, 1),
        "status_code": _token(sp, 8),
        "response_size": whole_number(_token(sp, 9)),
    }


def positional_hour(line: Column) -> Column:
    """Local hour of day (0-23) written at characters 14-15 of the fourth token, else null."""
    sp3 = _token(positional_tokens(line), 3)
    hh = F.substring(sp3, 14, 2)
    return F.when(hh.rlike("^[0-9]{2}$") & (hh.cast("int") <= 23), hh.cast("int"))


def repaired_line(line: Column) -> Column:
    """The line with every backslash-quote pair deleted, as the strict reader sees it."""
    return F.replace(line, F.lit('\\"'), F.lit(""))


def is_strict_record(line: Column) -> Column:
    """True when the repaired line starts with a complete strict record."""
    return repaired_line(line).rlike(STRICT_LINE)


def relaid_record(text: Column) -> Column:
    """The strict record at the start of ``text`` re-laid for splitting (see ``_RELAY``).

    A text with no record at its start comes back unchanged, so "re-laid text differs from
    the text" is the acceptance test; a record always differs, since its client is followed
    by ``"`` in the re-laid form and by a space in the line.
    """
    return F.regexp_replace(text, "(?s)^" + STRICT_RECORD + ".*", _RELAY)


def fields_from_relaid(relaid: Column) -> dict[str, Column]:
    """The ten text fields of a re-laid record, cut by plain splits."""
    parts = F.split(relaid, '"', len(_RELAID_ORDER) + 1)
    fields = {name: _token(parts, i) for i, name in enumerate(_RELAID_ORDER)}
    tail = _token(parts, len(_RELAID_ORDER))
    fields["access_date"] = F.substring_index(tail, "]", 1)
    fields["path"] = tail.substr(F.length(fields["access_date"]) + 2, F.length(tail))
    return {name: fields[name] for name in STRICT_FIELDS}


def strict_fields(text: Column) -> dict[str, Column]:
    """The ten text fields of a text that starts with a strict record.

    Only meaningful where :func:`is_strict_record` (or a record match) holds; text after
    the record is ignored. Uses one regex replacement instead of ten extractions.
    """
    return fields_from_relaid(relaid_record(text))


def reject_reason(line: Column) -> Column:
    """The first reason that fits a line the strict reader rejects.

    ``malformed`` when the line does not start with three non-empty tokens and `` [``;
    ``client`` when the first token is not a dotted-digit address; ``user`` when the
    ident or user token is not ``-``; ``escape`` when the line holds a backslash-quote
    pair; otherwise ``malformed``.
    """
    return (
        F.when(~line.rlike(r"^[^ ]+ [^ ]+ [^ ]+ \["), F.lit("malformed"))
        .when(~line.rlike(r"^[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+ "), F.lit("client"))
        .when(~line.rlike(r"^[^ ]+ - - \["), F.lit("user"))
        .when(line.contains('\\"'), F.lit("escape"))
        .otherwise(F.lit("malformed"))
    )
