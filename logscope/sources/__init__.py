"""Sources and sinks: text lines, key/total files and delimited exports."""

from logscope.sources.delimited import ALMOST_EQUAL, read_delimited, write_delimited
from logscope.sources.text import (
    parse_totals,
    read_key_values,
    read_lines,
    read_totals,
    write_lines,
    write_totals,
)

__all__ = [
    "ALMOST_EQUAL",
    "parse_totals",
    "read_key_values",
    "read_lines",
    "read_totals",
    "write_lines",
    "write_totals",
]
