"""Helpers that the text operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Bytes of input that a Python worker holds as Python objects at a time.
SLICE_BYTES = 8 << 20


def id_and_text(docs: DataFrame) -> DataFrame:
    """The columns ``doc_id`` and ``text`` alone, a null text as the empty one."""
    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), F.coalesce(docs["text"], F.lit("")).alias("text"))


def map_slices(rows: DataFrame, function: Callable[[dict], dict], schema: str) -> DataFrame:
    """``function`` applied to all rows, a slice of bounded size at a time.

    It gets the slice's columns as lists and returns the columns of ``schema``, of any length.
    A worker's memory is bounded by the slice (or by one row, if that is larger), whatever the
    size of the partition.
    """
    fields = StructType.fromDDL(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target = to_arrow_schema(fields)
        for batch in batches:
            for part in slices(batch):
                yield pa.RecordBatch.from_pydict(function(part.to_pydict()), schema=target)

    return rows.mapInArrow(run, fields)


def slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in parts of bounded size, or of one row."""
    if batch.num_rows > 1 and batch.nbytes > SLICE_BYTES:
        half = batch.num_rows // 2
        yield from slices(batch.slice(0, half))
        yield from slices(batch.slice(half))
    elif batch.num_rows:
        yield batch
