"""Column expressions: log fields, value typing and hashing."""

from logscope.functions.hashing import pair_digest, text_digest
from logscope.functions.logfields import (
    STRICT_FIELDS,
    is_strict_record,
    positional_fields,
    positional_hour,
    reject_reason,
    repaired_line,
    strict_fields,
)
from logscope.functions.values import access_time, browser_token, clean_size, size_or_null, strict_size

__all__ = [
    "STRICT_FIELDS",
    "access_time",
    "browser_token",
    "clean_size",
    "is_strict_record",
    "pair_digest",
    "positional_fields",
    "positional_hour",
    "reject_reason",
    "repaired_line",
    "size_or_null",
    "strict_fields",
    "strict_size",
    "text_digest",
]
