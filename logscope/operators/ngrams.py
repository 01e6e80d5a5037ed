"""Character n-grams inside white-space tokens.

Tokens are maximal runs of characters other than space, tab, newline, carriage return and
form feed; other Unicode spaces belong to tokens. Lengths and positions count code
points, and case and punctuation are kept. Each line becomes its grams in one generator
(no intermediate token rows), and the count is a partial-then-final aggregate, so the
shuffle carries at most one row per distinct gram per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logscope.operators.ranking import top_k

TOKEN_CHARACTER = r"[^ \t\n\r\f]"


def _check_n(n: int) -> int:
    if not isinstance(n, int) or isinstance(n, bool) or n < 1:
        raise ValueError(f"n must be a whole number of at least 1, got {n!r}")
    return n


def ngram_column(col: str, n: int, drop_last: bool = True) -> F.Column:
    """The grams of one text column as an array.

    A token of length L gives its n-character substrings starting at positions
    0..L-n-1 with ``drop_last`` (each token's last gram omitted),
    or 0..L-n without it (every gram, as usually defined).
    """
    n = _check_n(n)
    following = TOKEN_CHARACTER if drop_last else ""
    # one pass over the text: at each character, the gram that begins there is captured ahead of the match
    return F.regexp_extract_all(F.col(col), F.lit(f"(?=({TOKEN_CHARACTER}{{{n}}}){following}){TOKEN_CHARACTER}"), F.lit(1))


def char_ngram_counts(df: DataFrame, col: str = "line", n: int = 3, drop_last: bool = True) -> DataFrame:
    """Occurrences of every distinct gram: ``(ngram, freq)``."""
    grams = df.select(F.explode(ngram_column(col, n, drop_last)).alias("ngram"))
    return grams.groupBy("ngram").agg(F.count(F.lit(1)).alias("freq"))


def ngram_index(df: DataFrame, file: str, line_no: str, col: str = "line", n: int = 3) -> DataFrame:
    """Which files hold each gram, how often, and the first line there: ``(ngram, <file>, freq, first_line)``."""
    grams = df.select(file, line_no, F.explode(ngram_column(col, n, drop_last=False)).alias("ngram"))
    return grams.groupBy("ngram", file).agg(F.count(F.lit(1)).alias("freq"), F.min(line_no).cast("int").alias("first_line"))


def top_ngrams(counts: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent grams, ties by gram in code-point order, ranked 1..k."""
    return top_k(counts, k, [F.desc("freq"), F.asc("ngram")])
