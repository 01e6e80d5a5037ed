"""Text and delimited sources and sinks: round trips, ordering, refusal and replacement."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from logscope.sources.delimited import ALMOST_EQUAL, read_delimited, write_delimited
from logscope.sources.text import read_key_values, read_lines, write_lines, write_totals

# Invented values with the separators, quotes, backslashes, padding and line breaks
# that an export must survive.
AWKWARD = [
    (1, 'a,b', 'say "hi"', "  padded  "),
    (2, "x≈y", "back\\slash\\", "line\nbreak"),
    (3, "", None, "plain"),
]
SCHEMA = "id bigint, a string, b string, c string"


@pytest.mark.parametrize("sep", [",", ALMOST_EQUAL])
def test_delimited_round_trip(spark, tmp_path, sep):
    df = spark.createDataFrame(AWKWARD, SCHEMA).repartition(2)
    path = str(tmp_path / "out")
    write_delimited(df, path, sep=sep)
    back = {r.id: r for r in read_delimited(spark, path, sep=sep, schema=SCHEMA).collect()}
    assert back[1].a == "a,b" and back[1].b == 'say "hi"' and back[1].c == "  padded  "
    assert back[2].a == "x≈y" and back[2].b == "back\\slash\\" and back[2].c == "line\nbreak"
    assert back[3].a is None and back[3].b is None


def test_delimited_write_replaces_earlier_output(spark, tmp_path):
    path = str(tmp_path / "out")
    write_delimited(spark.createDataFrame(AWKWARD, SCHEMA), path)
    write_delimited(spark.createDataFrame(AWKWARD[:1], SCHEMA), path)
    assert read_delimited(spark, path, schema=SCHEMA).count() == 1


def test_delimited_header_names_columns_and_no_index(spark, tmp_path):
    path = str(tmp_path / "out")
    write_delimited(spark.createDataFrame(AWKWARD, SCHEMA).coalesce(1), path)
    first = spark.read.text(path).first().value
    assert first == "id,a,b,c"


def test_totals_sorted_across_files_and_refuse_existing(spark, tmp_path):
    df = spark.createDataFrame([(f"k{i:03d}", i) for i in range(200)], "k string, v bigint").repartition(5)
    path = str(tmp_path / "totals")
    # Keep the sort's partitions apart so the output spans several files.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_totals(df, path, "k", "v")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = sorted(p for p in (tmp_path / "totals").iterdir() if p.name.startswith("part-"))
    assert len(files) > 1
    keys = [line.split("\t")[0] for f in files for line in f.read_text().splitlines()]
    assert keys == sorted(keys) and len(keys) == 200
    back = {r.k: r.v for r in read_key_values(spark, path, "k", "v").collect()}
    assert back["k007"] == 7
    with pytest.raises(AnalysisException):
        write_totals(df, path, "k", "v")


def test_read_lines_concatenates_inputs_and_keeps_duplicates(spark, tmp_path):
    a, b = str(tmp_path / "a"), str(tmp_path / "b")
    write_lines(spark.createDataFrame([("x",), ("",), ("x",)], "line string"), a)
    write_lines(spark.createDataFrame([("y",)], "line string"), b)
    got = sorted(r.line for r in read_lines(spark, a, b).collect())
    assert got == ["", "x", "x", "y"]
    assert read_lines(spark, a).where(F.col("line") == "x").count() == 2


def test_a_file_without_line_breaks_is_read_by_several_tasks(spark, tmp_path):
    rows = spark.range(20_000).selectExpr("cast(id AS string) AS a", "'x,y' AS b").coalesce(1)
    write_delimited(rows, f"{tmp_path}/out")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "40k")
    try:
        split = read_delimited(spark, f"{tmp_path}/out", line_breaks=False)
        whole = read_delimited(spark, f"{tmp_path}/out")
        assert split.rdd.getNumPartitions() > 1 == whole.rdd.getNumPartitions()
        assert sorted(map(tuple, split.collect())) == sorted(map(tuple, rows.collect()))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
