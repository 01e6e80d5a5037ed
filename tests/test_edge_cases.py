"""Edge cases of the log readers, the traffic questions, n-grams and totals, on small invented rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from logscope.operators import logs as L
from logscope.operators import ngrams
from logscope.operators import traffic as T
from logscope.sources.text import parse_totals

# Twelve invented log lines (documentation addresses and hosts), covering host-name
# clients, user names, escaped quotes, a referrer ending in a backslash, a space inside a
# path, a missing third quoted field, a truncated line and garbage.
EDGE_LINES = [
    '192.0.2.1 - - [05/Mar/2024:00:30:00 +0200] "GET /img/icons/a.png HTTP/1.1" 200 40000 "-" "Mozilla/5.0 Chrome/120.0 Safari/537.36" "-"',
    '192.0.2.1 - - [05/Mar/2024:09:00:00 +0100] "HEAD /IMG/ICONS/b.png HTTP/1.1" 404 0 "-" "curl/8.0" "-"',
    '192.0.2.2 - - [05/Mar/2024:09:01:00 +0100] "GET /img/icons HTTP/1.1" 304 - "" "" "-"',
    '192.0.2.3 - - [05/Mar/2024:09:02:00 +0100] "POST /login HTTP/1.0" 200 500 "-" "\\"Probe/1.0\\"" "-"',
    '192.0.2.4 - - [06/Mar/2024:09:03:00 +0100] "post /login HTTP/1.1" 500 500 "-" "-" "-"',
    'gw.example.org - - [06/Mar/2024:09:04:00 +0100] "GET /big HTTP/1.1" 200 3000000000 "-" "curl/8.0" "-"',
    '192.0.2.5 - kim [06/Mar/2024:09:05:00 +0100] "GET / HTTP/1.1" 200 10 "-" "curl/8.0" "-"',
    '192.0.2.5 - - [06/Mar/2024:09:06:00 +0100] "GET / HTTP/1.1" 404 20 "http://example.org/?q=\\\\" "curl/8.0" "-"',
    '192.0.2.6 - - [06/Mar/2024:09:07:00 +0100] "GET /a b HTTP/1.1" 404 7 "-" "curl/8.0" "-"',
    '192.0.2.7 - - [06/Mar/2024:09:08:00 +0100] "GET /c HTTP/1.1" 200 30 "-" "curl/8.0"',
    '192.0.2.8 - - [05/Mar/2024:09:09:00 +0100] "GET /cut',
    "garbage",
]


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame([(i + 1, line) for i, line in enumerate(EDGE_LINES)], "line_id bigint, line string")


@pytest.fixture(scope="module")
def fields(lines):
    return L.split_log_fields(lines).cache()


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_strict_reader_accepts_and_rejects(lines):
    accepted = [r.line_id for r in L.parse_access_log(lines).collect()]
    assert sorted(accepted) == [1, 2, 3, 4, 5, 9]
    reasons = {r.line_id: r.reason for r in L.rejected_lines(lines).collect()}
    assert reasons == {6: "client", 7: "user", 8: "escape", 10: "malformed", 11: "malformed", 12: "malformed"}


def test_typed_table_sizes_times_and_browsers(lines):
    typed = {r.line_id: r for r in L.typed_log_table(L.parse_access_log(lines)).collect()}
    assert [typed[i].response_size for i in (1, 2, 3, 4, 5, 9)] == [40000, 0, 0, 500, 500, 7]
    assert [typed[i].web_browser for i in (1, 2, 3, 4, 5, 9)] == ["Safari", "curl", None, "Probe", "-", "curl"]
    first = typed[1]
    assert first.access_ts == dt.datetime(2024, 3, 4, 22, 30)
    assert first.utc_offset == "+0200"
    assert first.log_date == dt.date(2024, 3, 5)


def test_directory_hits_match_whole_line(lines):
    assert rows(T.directory_hits(lines, "/img/icons"), "directory", "hits") == [("/img/icons", 2)]


def test_client_hits_no_match_gives_no_row(fields):
    assert rows(T.client_hits(fields, "192.0.2.1"), "ip", "hits") == [("192.0.2.1", 2)]
    assert T.client_hits(fields, "192.0.2.99").count() == 0


def test_method_counts_case_kept_and_post_ignores_case(fields):
    assert dict(rows(T.method_counts(fields), "method", "hits")) == {"GET": 8, "HEAD": 1, "POST": 1, "post": 1}
    assert rows(T.method_hits(fields, "post"), "method", "hits") == [("POST", 2)]


def test_status_hits_judge_shifted_tokens(fields):
    assert rows(T.status_hits(fields, "404"), "status_code", "hits") == [("404", 2)]


def test_bytes_on_local_days_in_64_bits(fields):
    assert rows(T.bytes_on_date(fields, dt.date(2024, 3, 5)), "total_bytes") == [(40500,)]
    assert rows(T.bytes_on_date(fields, dt.date(2024, 3, 6)), "total_bytes") == [(3000000964,)]
    assert rows(T.bytes_on_date(fields, dt.date(2024, 3, 6), "200"), "total_bytes") == [(3000000040,)]
    assert T.bytes_on_date(fields, dt.date(2020, 12, 19)).count() == 0


def test_bytes_per_client_skips_clients_without_sizes(fields):
    totals = dict(rows(T.bytes_per_client(fields), "ip", "total_bytes"))
    assert len(totals) == 7
    assert "192.0.2.2" not in totals and "192.0.2.8" not in totals and "garbage" not in totals


def test_top_k_tie_rules(fields):
    assert rows(T.most_hit_paths(fields, 1), "path", "hits") == [("/", 2)]
    assert rows(T.most_frequent_clients(fields, 1), "ip", "hits") == [("192.0.2.1", 2)]
    totals = T.bytes_per_client(fields)
    collapsed = [(r.ip, r.total_bytes) for r in T.top_clients_by_bytes(totals, 3).collect()]
    assert collapsed == [("gw.example.org", 3000000000), ("192.0.2.1", 40000), ("192.0.2.4", 500)]
    plain = [(r.rank, r.ip) for r in T.top_clients_by_bytes(totals, 3, collapse_ties=False).collect()]
    assert plain == [(1, "gw.example.org"), (2, "192.0.2.1"), (3, "192.0.2.3")]


def test_positional_fields_of_odd_lines(spark):
    df = spark.createDataFrame(
        [(1, ""), (2, "   "), (3, "a b c [31/Feb/2021:10:00:00"), (4, "a b c [05/mar/2021:10:00:00"),
         (5, 'x y z [05/Mar/2021:25:61:00 +0100] "GET /p HTTP/1.1" 200 -12 "-"'),
         (6, 'x y z [05/Mar/2021:10:00:00 +0100] "GET /p HTTP/1.1" 200 99999999999999999999 "-"')],
        "line_id bigint, line string",
    )
    got = {r.line_id: r for r in L.split_log_fields(df).collect()}
    assert got[1].ip == "" and got[1].method is None and got[1].path is None
    assert got[2].ip == ""
    assert got[3].log_date is None and got[4].log_date is None
    assert got[5].log_date == dt.date(2021, 3, 5) and got[5].response_size == -12
    assert got[6].response_size is None


def test_extract_log_records_collapses_doubled_quotes(spark):
    one = '192.0.2.1 - - [05/Mar/2024:00:30:00 +0200] "GET /x HTTP/1.1" 200 1 "-" ""Probe"" "-"'
    df = spark.createDataFrame([(1, one + " " + one), (2, "nothing here")], "line_id bigint, line string")
    found = L.extract_log_records(df).collect()
    assert [(r.line_id, r.match_no, r.user_agent) for r in found] == [(1, 1, "Probe"), (1, 2, "Probe")]


def test_ngrams_drop_last_and_full(spark):
    df = spark.createDataFrame([("hello ab abc hello",)], "line string")
    assert dict(rows(ngrams.char_ngram_counts(df, "line", 3), "ngram", "freq")) == {"hel": 2, "ell": 2}
    full = dict(rows(ngrams.char_ngram_counts(df, "line", 3, drop_last=False), "ngram", "freq"))
    assert full == {"hel": 2, "ell": 2, "llo": 2, "abc": 1}


def test_ngrams_count_code_points(spark):
    # An emoji outside the Basic Multilingual Plane is one character.
    df = spark.createDataFrame([("a\U0001F600bc x\u00a0yz\tq",)], "line string")
    grams = dict(rows(ngrams.char_ngram_counts(df, "line", 3), "ngram", "freq"))
    assert grams == {"a\U0001F600b": 1, "x\u00a0y": 1}


def test_ngrams_reject_n_below_one(spark):
    df = spark.createDataFrame([("abc",)], "line string")
    with pytest.raises(ValueError):
        ngrams.char_ngram_counts(df, "line", 0)


def test_parse_totals_counts_bad_totals(spark):
    df = spark.createDataFrame([("a\t5",), ("a 7 extra",), ("b x",), ("c",), ("  d 3",), ("",)], "line string")
    obs = Observation("totals")
    parsed = rows(parse_totals(df, "line", obs), "key", "total")
    assert parsed == [("a", 5), ("a", 7)]
    assert obs.get["bad_totals"] == 2


def test_clean_and_strict_sizes(spark):
    df = spark.createDataFrame(
        [(1, "12"), (2, " 512 "), (3, "-"), (4, None), (5, "1,024"), (6, "12.0"), (7, "2.5e3"), (8, "NaN"),
         (9, "n/a"), (10, "99999999999999999999"), (11, "+7")],
        "export_row bigint, response_size string",
    )
    cleaned = dict(rows(L.clean_response_size(df), "export_row", "response_size"))
    assert cleaned == {1: 12, 2: 512, 3: 0, 4: 0, 5: 0, 6: 0, 7: 0, 8: 0, 9: 0, 10: 0, 11: 7}
    good = df.where(F.col("export_row").isin(1, 2, 11))
    assert dict(rows(L.cast_response_size(good), "export_row", "response_size")) == {1: 12, 2: 512, 11: 7}
    with pytest.raises(Exception, match="not a whole number"):
        L.cast_response_size(df).collect()


def test_table_size_counts_nulls_and_repeats(spark):
    df = spark.createDataFrame([(1, None), (1, None), (2, "x")], "a bigint, b string")
    row = L.table_size(df).collect()[0]
    assert (row.n_rows, row.n_columns, row.n_cells) == (3, 2, 6)


def test_typed_table_reads_each_time_once(spark):
    lines = spark.range(3).selectExpr("id AS line_id", "'x' AS line")
    plan = L.typed_log_table(L.parse_access_log(lines))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("dd/MMM/yyyy:HH:mm:ss Z") == 1


def test_agents_are_mapped_once_for_their_browser(spark):
    agents = ["a b/1", "a\tb/1\n", "a\u2003b\u3000", "/x", " \t", "", None, "é/2 ", "a\x1f"]
    found = L.add_browser(spark.createDataFrame([(agent,) for agent in agents], "user_agent string"))
    assert [row.web_browser for row in found.collect()] == ["b", "b", "b", "", None, None, None, "é", "a"]
    plan = L.add_browser(spark.range(3).selectExpr("string(id) AS user_agent"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("translate(") == 1
