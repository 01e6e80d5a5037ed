"""The hashed key/value store: it keeps only the SHA-256 digest of each value, under its key.

A store is a Parquet table ``(key string, value_hash string)``, unique on ``key``. Every
change writes a new snapshot folder; a snapshot that is being read is never overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logscope.functions.hashing import text_digest
from logscope.operators.joins import lookup_join, requested


class StoreInputError(ValueError):
    """The owner's data has a null key, a null value or a repeated key."""


def check_owner_rows(df: DataFrame, key: str, value: str) -> None:
    """Fails unless every key and value is non-null and no key repeats.

    One partial aggregation keyed by ``key``; only keys and a null flag are shuffled.
    """
    per_key = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("_n"),
        F.max(F.col(value).isNull().cast("int")).alias("_null_value"),
    )
    problems = per_key.where(F.col(key).isNull() | (F.col("_n") > 1) | (F.col("_null_value") == 1))
    bad = problems.limit(3).collect()
    if bad:
        described = ", ".join(
            f"key={row[key]!r} rows={row['_n']} null_value={bool(row['_null_value'])}" for row in bad
        )
        raise StoreInputError(f"owner data must have non-null, unique keys and non-null values: {described}")


def hashed(df: DataFrame, key: str, value: str) -> DataFrame:
    """``(key, value_hash)`` rows, hashing each value map-side."""
    return df.select(F.col(key).alias("key"), text_digest(F.col(value)).alias("value_hash"))


def load_hashed(df: DataFrame, key: str, value: str, path: str | None = None) -> DataFrame:
    """Checks the owner's data, then returns (and writes to ``path``) its hashed store.

    Nothing is written when the check fails.
    """
    check_owner_rows(df, key, value)
    store = hashed(df, key, value)
    if path is None:
        return store
    store.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema("key string, value_hash string").parquet(path)


def winning_writes(writes: DataFrame, key: str = "wr_key", value: str = "wr_value",
                   order: tuple[str, ...] = ("written_at", "write_id")) -> DataFrame:
    """The last write per key: latest ``written_at``, ties to the larger ``write_id``.

    A write delivered twice is identical in every column, so it cannot change the
    winner. Values are hashed before the shuffle (64 characters instead of the value),
    and ``max_by`` aggregates partially, so a key receiving many writes costs one partial
    row per task.
    """
    return writes.groupBy(F.col(key).alias("key")).agg(
        F.max_by(text_digest(F.col(value)), F.struct(*[F.col(c) for c in order])).alias("value_hash")
    )


def upsert_hashed(store: DataFrame, writes: DataFrame, key: str = "wr_key", value: str = "wr_value",
                  order: tuple[str, ...] = ("written_at", "write_id")) -> DataFrame:
    """The store after ``writes``: new keys inserted, written keys overwritten, none deleted.

    Stored rows whose key was not written are kept (an anti join against the written
    keys), and the winning writes are added. When the writes are few, Spark broadcasts
    their keys and the store is only scanned, never shuffled.
    """
    winners = winning_writes(writes, key, value, order)
    kept = store.join(winners.select("key"), "key", "left_anti")
    return kept.select("key", "value_hash").unionByName(winners.select("key", "value_hash"))


def lookup_keys(store: DataFrame, requests: DataFrame, req_key: str = "req_key",
                keep: tuple[str, ...] = ("request_id",)) -> DataFrame:
    """The stored digest for each request (null when absent or when the key is null).

    Keys compare exactly. Every request gives one row, repeated requests included.
    """
    asked = requests.select(*keep, req_key)
    answered = lookup_join(asked, requested(store, "key", asked, req_key), req_key, "key")
    return answered.select(*keep, req_key, "value_hash")
