"""Tool calls of made-up conversations: links, order, checks and canonical JSON."""

from __future__ import annotations

import json

import pytest

from logscope.llm.tool_calls import format_tool_calls

TOOLS = [("find", {"query": "string", "limit": "integer", "deep": "object"}, ["query"]), ("stop", {}, None)]


@pytest.fixture(scope="module")
def found(spark):
    chain = [(2, f"c{k}", k, "stop", "{}", f"c{k - 1}" if k else None) for k in range(40)]
    calls = [
        (1, "a", 0, "find", '{"query": "x", "deep": {"z": 1.0, "b": [1, 2.50]}}', None),
        (1, "a", 0, "find", '{"query": "x", "deep": {"z": 1.0, "b": [1, 2.50]}}', None),
        (1, "b", 1, "find", '{"limit": "3", "more": null}', "a"),
        (1, "c", 2, "paint", "not json", "gone"),
        (1, "d", 3, "stop", "{}", "e"),
        (1, "e", 4, "stop", None, "d"),
        (1, None, 5, "stop", "{}", None),
        *chain,
    ]
    results = [(1, "a", 1, 'say "hi"'), (1, "b", 2, None), (1, "x", 3, "lost"), (1, "b", 5, "later"), (None, "a", 1, "nowhere")]
    result = format_tool_calls(
        spark.createDataFrame(calls, "conv_id long, call_id string, turn long, name string, arguments string, after_id string"),
        spark.createDataFrame(results, "conv_id long, call_id string, turn long, content string"),
        spark.createDataFrame(TOOLS, "name string, parameters map<string,string>, required array<string>"),
    )
    assert not any(kind in result._jdf.queryExecution().toString() for kind in ("Python", "Arrow", "Pandas"))
    return {(row["conv_id"], row["call_id"]): row for row in result.collect()}


def test_every_call_and_lost_result_has_a_row(found):
    assert set(found) == {(1, c) for c in "abcdex"} | {(2, f"c{k}") for k in range(40)}


def test_canonical_json(found):
    assert found[1, "a"]["json"] == '{"arguments":{"deep":{"b":[1,2.5],"z":1},"query":"x"},"id":"a","name":"find","result":"say \\"hi\\""}'
    assert json.loads(found[1, "c"]["json"]) == {"arguments": None, "id": "c", "name": "paint", "result": None}


def test_problems(found):
    assert found[1, "a"]["problems"] == []
    assert found[1, "b"]["problems"] == ["missing query", "repeated id", "unknown more", "wrong type limit"]
    assert found[1, "c"]["problems"] == ["bad arguments", "no result", "unknown call", "unknown tool"]
    assert found[1, "d"]["problems"] == ["circular", "no result"]
    assert found[1, "e"]["problems"] == ["bad arguments", "circular", "no result"]
    assert found[1, "x"]["problems"] == ["no call"]


def test_depths_order_calls_after_what_they_need(found):
    assert [found[2, f"c{k}"]["depth"] for k in range(40)] == list(range(40))
    assert (found[1, "b"]["depth"], found[1, "c"]["depth"], found[1, "d"]["depth"]) == (1, 0, None)


def test_tools_that_share_a_name_have_a_defined_schema(spark):
    calls = spark.createDataFrame([(1, "a", 0, "find", "{}", None)], "conv_id long, call_id string, turn long, name string, arguments string, after_id string")
    results = spark.createDataFrame([(1, "a", 1, "ok")], "conv_id long, call_id string, turn long, content string")
    tools = [("find", {"text": "string"}, ["text"]), ("find", {"after": "string"}, ["after"]), (None, {}, None)]
    for rows in (tools, tools[::-1]):
        described = spark.createDataFrame(rows, "name string, parameters map<string,string>, required array<string>")
        assert format_tool_calls(calls, results, described).first()["problems"] == ["missing after"]
