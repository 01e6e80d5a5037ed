"""The text search equals reading every file, and leaves files unread that cannot match."""

from __future__ import annotations

import glob
import os
import re

import pytest

from logscope.operators import search
from logscope.operators.ngrams import ngram_column
from logscope.plans import text
from tests.compare import assert_same_rows

TEXTS = ("limit</name>", "retry buffer", "Schlüssel", "メモリキュー", "🚀✓")


def test_search_equals_a_full_scan(spark, sf_dir, duck):
    expected = duck.execute(text.TEXT_SEARCH_SQL)
    names = [d[0] for d in expected.description]
    rows = expected.fetchall()
    assert_same_rows(text.text_search_job(spark, sf_dir), rows, names)
    assert len({row[0] for row in rows}) > 1


def test_files_that_cannot_match_are_not_read(spark, tmp_path):
    # made-up files: only a and b hold all trigrams of the text, and only a the text itself
    lines = [("a", 1, "xx needle yy"), ("a", 2, "needleneedle"), ("b", 1, "need eedl edle"), ("c", 1, "need"), ("d/e f", 1, "nothing")]
    tables = str(tmp_path / "tables")
    rows = [(k, *line) for k, line in enumerate(lines)]
    spark.createDataFrame(rows, "text_line_id long, file_path string, line_no int, line string").write.parquet(f"{tables}/text_lines.parquet")
    out = str(tmp_path / "out")
    store = text.build_text_store(spark, tables, out)
    for kept in glob.glob(f"{out}/lines/file_path=*/*.parquet"):
        if "file_path=a" not in kept and "file_path=b" not in kept:
            # overwritten with something that is no Parquet file
            with open(kept, "wb") as file:
                file.write(b"broken")
            crc = os.path.join(os.path.dirname(kept), f".{os.path.basename(kept)}.crc")
            if os.path.exists(crc):
                os.remove(crc)
    found = text.search_text_store(spark, store, ["needle", "needle", "absent text"])
    assert sorted(map(tuple, found.collect())) == [("needle", 0, "a", 1, "xx needle yy"), ("needle", 1, "a", 2, "needleneedle")]


def test_short_texts_and_blanks_are_found_anywhere(spark, small_dir):
    store = text.build_text_store(spark, small_dir)
    lines = spark.read.parquet(f"{small_dir}/text_lines.parquet").collect()
    for wanted in ("e ", "a", " a b", "", "ß"):
        expected = [(wanted, row.text_line_id, row.file_path, row.line_no, row.line) for row in lines if wanted in row.line]
        assert_same_rows(text.search_text_store(spark, store, [wanted]), expected)


def test_names_of_files_come_from_the_list_of_the_store(spark, small_dir, monkeypatch):
    seen = []
    candidate_files = search.candidate_files
    monkeypatch.setattr(search, "candidate_files", lambda index, files, texts: seen.append(files) or candidate_files(index, files, texts))
    store = text.build_text_store(spark, small_dir)
    text.search_text_store(spark, store, ["e "])
    assert all(f"{store}/files/" in name for name in seen[0].inputFiles())
    lines = spark.read.parquet(f"{small_dir}/text_lines.parquet")
    assert_same_rows(seen[0], lines.select("file_path").distinct().collect())


@pytest.mark.parametrize("drop_last", [True, False])
@pytest.mark.parametrize("n", [1, 3])
def test_grams_are_cut_in_one_pass(spark, capsys, n, drop_last):
    # made-up lines: characters outside the basic plane, combining ones, every separator, and signs that patterns use
    lines = ["", " ", "ab", "abc", "a b\tcdef\x0bg\x0chijk\r\nlmn", "🚀✓🚀🚀x", "e\u0301e\u0301ab 𝒳𝒴𝒵𝒲", "\u0085ab\u3000cd $1\\d(.", "a" * 500]
    found = spark.createDataFrame([(line,) for line in [None, *lines]], "line string").select("line", ngram_column("line", n, drop_last).alias("grams"))
    tokens = {line: re.split("[ \t\n\r\f]+", line) for line in lines}
    expected = [(line, [t[k : k + n] for t in tokens[line] for k in range(len(t) - n + 1 - drop_last)]) for line in lines]
    assert_same_rows(found, [(None, None), *expected])
    found.explain()
    assert "lambda" not in capsys.readouterr().out
