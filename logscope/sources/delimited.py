"""Delimited text with a header, separated by ``,`` or by ``≈`` (U+2248)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# The separator of the log exports that are not comma-separated: ALMOST EQUAL TO.
ALMOST_EQUAL = "≈"

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Rows per file. A file whose values may hold line breaks is read by one task, so files stay small.
FILE_ROWS = 1_000_000


def write_delimited(df: DataFrame, path: str, sep: str = ",", mode: str = "overwrite") -> None:
    """Writes a header and the rows, with no index column; replaces earlier output by default.

    Values holding the separator, a quote or a line break are quoted, with inner quotes
    doubled. Times are written as ISO-8601 text.
    """
    (
        df.write.mode(mode)
        .options(**_CSV_OPTIONS)
        .option("maxRecordsPerFile", FILE_ROWS)
        .option("sep", sep)
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .csv(path)
    )


def read_delimited(
    spark: SparkSession,
    path: str,
    sep: str = ",",
    schema: StructType | str | None = None,
    line_breaks: bool = True,
) -> DataFrame:
    """Reads delimited text with a header. Without a schema every column is a string.

    Text cannot tell an empty value from a missing one, so both come back as null. For files
    whose values hold no line breaks, turn ``line_breaks`` off: several tasks then share a file.
    """
    reader = spark.read.options(**_CSV_OPTIONS).option("sep", sep).option("multiLine", line_breaks)
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", "false")
    return reader.csv(path)
