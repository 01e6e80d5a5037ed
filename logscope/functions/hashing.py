"""SHA-256 helpers for the hashed store and the Merkle tree (lower-case hex digests)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def text_digest(text: Column) -> Column:
    """SHA-256 of the UTF-8 bytes of a text, exactly as stored (no trimming)."""
    return F.sha2(text.cast("string"), 256)


def pair_digest(left: Column, right: Column) -> Column:
    """SHA-256 of the raw 32-byte digests ``left`` then ``right`` (hex in, hex out)."""
    return F.sha2(F.unhex(F.concat(left, right)), 256)


def pair_digest_sql(left: str, right: str) -> str:
    """:func:`pair_digest` as SQL text, for use inside higher-order functions."""
    return f"sha2(unhex(concat({left}, {right})), 256)"
