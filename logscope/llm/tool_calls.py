"""Tool calls of conversations, linked with their results, checked, ordered and written as JSON."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logscope.session import staged

#: JSON types by the name that Spark gives to a parsed value.
_JSON_TYPES = {
    "string": "^STRING$",
    "integer": r"^(BIGINT|DECIMAL\(\d+,0\))$",
    "number": r"^(BIGINT|DOUBLE|FLOAT|DECIMAL\(.*\))$",
    "boolean": "^BOOLEAN$",
    "array": "^ARRAY<.*>$",
    "object": "^OBJECT<.*>$",
}


def format_tool_calls(calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """One row per call of a tool, with its result, as canonical JSON.

    ``calls``: conv_id, call_id, turn, name, arguments (JSON text), after_id (the call whose result
    this one needs, or null). ``results``: conv_id, call_id, turn, content. ``tools``: name,
    parameters (map of a name to string, integer, number, boolean, array or object), required (array).

    - ``json`` has the keys arguments, id, name and result, in this order at every level, no blanks
      and numbers in shortest form. Arguments that are not JSON are null there.
    - ``depth`` counts the calls that must come before. Sorting a conversation by depth, turn and
      call_id puts every call after what it needs. It is null for calls that wait for each other.
    - ``problems`` lists what is wrong, sorted: ``bad arguments``, ``circular``, ``missing NAME``,
      ``no call``, ``no result``, ``repeated id``, ``unknown NAME``, ``unknown call``, ``unknown tool``,
      ``wrong type NAME``.

    Equal rows count once. Of different calls or results with one id the earliest turn is used (ties:
    the least name and arguments), and of different tools with one name the one whose sorted parameters
    come first. Ids of null link with nothing and such rows are left out. A result
    without a call gives a row with a null name. Other columns are ignored.
    """
    key = ["conv_id", "call_id"]
    first_call = F.min(F.struct("turn", "name", "arguments", "after_id")).alias("call")
    calls = calls.select(*key, "turn", "name", "arguments", "after_id").dropna(subset=key).distinct()
    calls = calls.groupBy(*key).agg(first_call, F.count("*").alias("n_calls"))
    results = results.select(*key, "turn", "content").dropna(subset=key).distinct()
    results = results.groupBy(*key).agg(F.min(F.struct("turn", "content")).alias("result"), F.count("*").alias("n_results"))
    linked = staged(
        calls.join(results.hint("shuffle_hash"), key, "full").select(*key, "call.*", "n_calls", "result.content", "n_results"), "linked-calls"
    )
    # maps have no order; their sorted entries do
    schema, order = F.struct("parameters", "required"), F.struct(F.array_sort(F.map_entries("parameters")), "required")
    described = tools.groupBy(F.col("name").alias("tool")).agg(F.min_by(schema, order).alias("schema")).select("tool", "schema.*")
    judged = (
        linked.join(_depths(linked), key, "left")
        .join(described, F.col("name") == F.col("tool"), "left")
        .withColumn("parsed", F.try_parse_json("arguments"))
        .withColumn("types", F.expr("transform_values(try_variant_get(parsed, '$', 'map<string,variant>'), (k, v) -> schema_of_variant(v))"))
    )
    canonical = F.struct(F.col("parsed").alias("arguments"), F.col("call_id").alias("id"), "name", F.col("content").alias("result"))
    return judged.select(
        *key, "turn", "name", "depth", F.array_sort(_problems()).alias("problems"),
        F.to_json(canonical, {"ignoreNullFields": "false"}).alias("json"),
    )


def _problems() -> Column:
    called = F.col("n_calls").isNotNull()
    known = F.col("types").isNotNull() & F.col("tool").isNotNull()
    given, parameters = F.map_keys("types"), F.col("parameters")

    def wrong_type(name: Column) -> Column:
        kind, value = F.element_at(parameters, name), F.element_at(F.col("types"), name)
        fits = F.lit(False)
        for json_type, pattern in _JSON_TYPES.items():
            fits = fits | ((kind == json_type) & value.rlike(pattern))
        return F.map_contains_key(parameters, name) & ~F.coalesce(fits, F.lit(False))

    def named(what: str, names: Column) -> Column:
        return F.when(known, F.transform(names, lambda name: F.concat(F.lit(what), name))).otherwise(F.array())

    def flag(what: str, condition: Column) -> Column:
        return F.when(condition, F.array(F.lit(what))).otherwise(F.array())

    return F.concat(
        flag("no call", ~called),
        flag("no result", F.col("n_results").isNull()),
        flag("repeated id", (F.col("n_calls") > 1) | (F.col("n_results") > 1)),
        flag("unknown tool", called & F.col("tool").isNull()),
        flag("bad arguments", called & F.col("types").isNull()),
        flag("unknown call", F.col("lost")),
        flag("circular", called & F.col("depth").isNull()),
        named("missing ", F.array_except(F.coalesce("required", F.array().cast("array<string>")), given)),
        named("unknown ", F.filter(given, lambda name: ~F.map_contains_key(parameters, name))),
        named("wrong type ", F.filter(given, wrong_type)),
    )


def _depths(calls: DataFrame) -> DataFrame:
    """How many calls come before each call. Every round doubles the steps that a call looks back.

    ``lost`` marks calls that need a call which does not exist; they count as first.
    """
    calls = calls.where("n_calls IS NOT NULL").select("conv_id", "call_id", "after_id")
    before = calls.select(F.col("conv_id").alias("conv"), F.col("call_id").alias("before"))
    steps = staged(
        calls.join(before, (F.col("conv_id") == F.col("conv")) & (F.col("after_id") == F.col("before")), "left").select(
            "conv_id", "call_id", "before",
            F.when(F.col("before").isNull(), 0).otherwise(1).cast("long").alias("depth"),
            (F.col("after_id").isNotNull() & F.col("before").isNull()).alias("lost"),
        ),
        "call-steps",
    )
    for _ in range(math.ceil(math.log2(steps.count() + 1)) + 1):
        if steps.where("before IS NOT NULL").isEmpty():
            break
        back = steps.select(
            F.col("conv_id").alias("conv"), F.col("call_id").alias("id"), F.col("before").alias("earlier"), F.col("depth").alias("more")
        )
        joined = steps.join(back, (F.col("conv_id") == F.col("conv")) & (F.col("before") == F.col("id")), "left")
        steps = staged(
            joined.select("conv_id", "call_id", F.col("earlier").alias("before"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"), "lost"),
            "call-steps",
        )
    return steps.select("conv_id", "call_id", F.when(F.col("before").isNull(), F.col("depth")).alias("depth"), "lost")
