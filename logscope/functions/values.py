"""Typing of exported log values: response size, request time and the browser token."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from logscope.functions.logfields import LOG_TIME_PATTERN, log_day

# Characters that Python's str.split() treats as white space, which is how the browser
# token of a user agent has always been cut: TAB, LF, VT, FF, CR, the file/group/record/
# unit separators, space, NEL, NBSP, OGHAM SPACE MARK, EN QUAD..HAIR SPACE, LINE and
# PARAGRAPH SEPARATOR, NARROW NBSP, MEDIUM MATHEMATICAL SPACE and IDEOGRAPHIC SPACE.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Those of them that an agent rarely has: all but the space.
_RARE_WHITESPACE = f"[{WHITESPACE.replace(' ', '')}]"

_SIZE_TEXT = r"^\s*([+-]?[0-9]+)\s*$"


def size_or_null(text: Column) -> Column:
    """Surrounding white space removed, an optional sign and ASCII digits within bigint range, else null."""
    digits = F.regexp_extract(text, _SIZE_TEXT, 1)
    return F.when(text.rlike(_SIZE_TEXT), digits.try_cast("bigint"))


def clean_size(text: Column) -> Column:
    """Response size as a bigint; missing, ``-`` and junk become 0. Never wraps."""
    return F.coalesce(size_or_null(text), F.lit(0).cast("bigint"))


def strict_size(text: Column, what: str = "response size") -> Column:
    """Response size as a bigint; any value that does not convert fails the whole job."""
    value = size_or_null(text)
    return F.when(value.isNotNull(), value).otherwise(
        F.raise_error(F.concat(F.lit(f"{what} is not a whole number: "), F.coalesce(text, F.lit("null"))))
    ).cast("bigint")


def access_instant(text: Column) -> Column:
    """The instant of a request time text (see :func:`access_time`)."""
    return F.when(text.rlike(LOG_TIME_PATTERN), F.try_to_timestamp(text, F.lit("dd/MMM/yyyy:HH:mm:ss Z")))


def access_time(text: Column, instant: Column | None = None) -> dict[str, Column]:
    """``dd/Mon/yyyy:HH:mm:ss +hhmm`` as (instant, offset text, local day).

    The instant is the local time minus the offset. The day is the one written in the
    log, never shifted by the offset. All three are null when the text is not exactly in
    that layout with an English month, or is not a real time (``25:61:00``, 31 Feb).
    ``instant`` is the text's :func:`access_instant`, if it is at hand.
    """
    ts = access_instant(text) if instant is None else instant
    return {
        "access_ts": ts,
        "utc_offset": F.when(ts.isNotNull(), F.substring(text, -5, 5)),
        "log_date": F.when(ts.isNotNull(), log_day(F.substring(text, 1, 11))),
    }


def browser_token(user_agent: Column) -> Column:
    """The last white-space token of the agent, cut before its first ``/``.

    A token, not a browser family: a Chrome agent gives ``Safari`` and ``-`` gives ``-``.
    Null when the agent is null, empty or only white space.
    """
    # Every white-space character becomes a space (a per-character map, only where there is one to
    # replace); after trimming, the last token is the text after the last space.
    mapped = F.translate(user_agent, WHITESPACE, " " * len(WHITESPACE))
    spaced = F.rtrim(F.when(user_agent.rlike(_RARE_WHITESPACE), mapped).otherwise(user_agent))
    token = F.substring_index(F.substring_index(spaced, " ", -1), "/", 1)
    return F.when(user_agent.rlike(f"[^{WHITESPACE}]"), token)
