"""Repairs the structure of conversations: turns alternate between user and assistant again.

Each turn is kept, given another role or deleted, and turns without text may be inserted, at the
least total cost. That is a shortest path through four states (which role may come next), found by
going back from the end with a vector of costs, one per state.

A conversation may hold most of all turns, so it is cut into chunks that are worked on at the same
time, though none knows the costs behind it. Each chunk first starts from a guess and keeps its
vectors. Then, for every other vector that can stand at its end, a fix-up pass runs over it again, but
only until the vector differs from the kept one by a constant: from there on all decisions are the
same. So the chunks' true ends can be stitched together, and the least audits be traced forwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logscope.llm.texts import map_slices, slices
from logscope.operators.numbering import index_within
from logscope.session import staged

#: Distinct turns of a conversation that are worked on together.
CHUNK = 1024

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5

#: States: nothing yet (0), after a system's (1), a user's (2) and an assistant's turn (3). What a role leads to from each.
NEXT = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}, "o": {}}
#: The role that fits each state: that of an inserted turn, or of one that gets another role.
FITTING = "uuau"
ROLES = {"u": "user", "a": "assistant"}
#: Costs at the end of a conversation. It may end where it is empty, or after an assistant's turn.
END = (0, 2 * INSERT, INSERT, 0)
#: Turns that must be deleted. Others are known by the initial of their role, or o; as a capital if truncated.
FORCED = "-"

NEIGHBOURS = ("su", "ua", "au")


def diagnosed_turns(turns: DataFrame) -> DataFrame:
    """The distinct rows of all conversations, ``times`` each occurs, and its first ``fault``.

    A turn is ``blank`` (nothing but white space), a ``duplicate`` (the conversation had its role and text
    before) or ``truncated`` (no ``.``, ``!`` or ``?`` at its end). Of ``times`` equal rows, all but the first are
    duplicates anyway, unless they are blank. ``row`` is a hash that tells rows apart.
    """
    rows = _identified(turns)
    last = F.substring(F.rtrim(F.translate("text", "\t\n\x0b\f\r", "     ")), -1, 1)
    fault = F.when(last == "", "blank").when(~last.isin(".", "!", "?"), "truncated")
    said = F.md5(F.concat_ws(":", F.coalesce(F.col("conv_id").cast("string"), F.lit("-")), F.length("role").cast("string"), "role", "text"))
    # rows are counted before they are shuffled, so many copies of one weigh no more than it alone
    rows = rows.select("row", "conv_id", "turn", "role", said.alias("said"), fault.alias("fault"))
    counted = staged(rows.groupBy(*rows.columns).agg(F.count("*").alias("times")), "counted-turns")
    first = counted.groupBy("said").agg(F.min(F.struct("turn", "row")).alias("first")).select(F.col("first.row").alias("first_row"))
    judged = counted.join(first, F.col("row") == F.col("first_row"), "left")
    repeated = F.col("first_row").isNull() & ~F.col("fault").eqNullSafe("blank")
    return judged.select("row", "conv_id", "turn", "role", "times", F.when(repeated, "duplicate").otherwise(F.col("fault")).alias("fault"))


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A report with one row per conversation, and the repaired turns, of ``conv_id, turn, role, text``.

    The report has ``gaps`` (numbers missing between the first and the last turn), how many turns are
    ``blank``, ``duplicate`` and ``truncated``, ``illegal`` (neighbours that may not follow each other), ``cost``, and
    ``audit``: K, R, D or I for each turn kept, given another role, deleted or inserted; among equally
    cheap ones the first in the alphabet. The repaired turns are ``conv_id``, ``position`` and ``part`` (their
    order), ``role`` and ``text``: an optional system turn and then pairs of user and assistant, or none.

    Turns are taken in order of ``turn``, null first, then of role and of a hash. A null role or text
    counts as one blank, and null is a conversation of its own. Other columns are ignored.
    """
    order = [F.col("turn"), F.col("role"), F.col("row")]
    numbered = staged(index_within(diagnosed_turns(turns), "conv_id", order, "position"), "ordered-turns")
    chunks = staged(_chunks(numbered), "conversation-chunks")
    traced = staged(_traced(chunks), "traced-chunks")
    return _report(numbered, chunks, traced), _repaired(turns, traced)


def conversation_hashes(repaired: DataFrame) -> DataFrame:
    """``conv_id`` and ``sha256`` of its turns as ``role:text``, joined by line breaks.

    One hash over a whole conversation has to be computed in order. The turns stream through it,
    so its length does not matter for memory.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, whole = None, None
        for part in chain.from_iterable(map(slices, batches)):
            done = []
            for conv_id, role, text in zip(*part.to_pydict().values(), strict=True):
                if whole is None or conv_id != current:
                    if whole:
                        done.append((current, whole.hexdigest()))
                    current, whole = conv_id, hashlib.sha256(f"{role}:{text}".encode())
                else:
                    whole.update(f"\n{role}:{text}".encode())
            yield table(done)
        if whole:
            yield table([(current, whole.hexdigest())])

    def table(done: list[tuple[int, str]]) -> pa.RecordBatch:
        return pa.record_batch([pa.array([conv_id for conv_id, _ in done], pa.int64()), pa.array([digest for _, digest in done], pa.string())], names=["conv_id", "sha256"])

    ordered = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "position", "part")
    return ordered.select("conv_id", "role", "text").mapInArrow(run, "conv_id long, sha256 string")


def _identified(turns: DataFrame) -> DataFrame:
    conv_id, turn = turns["conv_id"].cast("long"), turns["turn"].cast("long")
    role, text = F.coalesce(turns["role"], F.lit(" ")), F.coalesce(turns["text"], F.lit(" "))
    numbers = (F.coalesce(number.cast("string"), F.lit("-")) for number in (conv_id, turn, F.length(role)))
    return turns.select(
        F.md5(F.concat_ws(":", *numbers, role, text)).alias("row"), conv_id.alias("conv_id"), turn.alias("turn"), role.alias("role"), text.alias("text")
    )


def _chunks(numbered: DataFrame) -> DataFrame:
    """Up to CHUNK consecutive turns of a conversation: their kinds as one string, further copies, initials and rows."""
    initial = F.substring("role", 1, 1)
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    kind = F.when(F.col("fault").isin("blank", "duplicate"), FORCED).when(F.col("fault") == "truncated", F.upper(known)).otherwise(known)
    turn = F.struct("position", kind.alias("kind"), (F.col("times") - 1).alias("copies"), initial.alias("initial"), "row")
    chunks = numbered.groupBy("conv_id", F.floor(F.col("position") / CHUNK).alias("chunk")).agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    return chunks.select("conv_id", "chunk", F.array_join("turns.kind", "").alias("kinds"), "turns.copies", "turns.initial", "turns.row")


class _Step(NamedTuple):
    """What a turn makes of the costs behind it: the costs before it, and the edits from each state."""

    before: tuple[int, ...]
    edits: tuple[str, ...]
    states: tuple[int, ...]


@lru_cache(maxsize=None)
def _step(behind: tuple[int, ...], kind: str) -> _Step:
    """One step back over a turn. Vectors are kept less their least cost, so ones that differ by a constant are equal."""
    costs, edits, states = [], [], []
    extra = TRUNCATED if kind.isupper() else 0
    for state in range(len(behind)):
        # in the order of the alphabet: the first of equally cheap ones wins
        options = [(DELETE + behind[state], "D", state)]
        if kind != FORCED:
            fitting = FITTING[state]
            if (after := NEXT[kind.lower()].get(state)) is not None:
                options.append((extra + behind[after], "K", after))
            after = NEXT[fitting][state]
            options.append((REROLE + extra + behind[after], "r" if fitting == "u" else "q", after))
        cost, edit, after = min(options, key=lambda option: option[0])
        costs.append(cost)
        edits.append(edit)
        states.append(after)
    # turns are inserted before this one where that is cheaper, or as cheap and not in place of a deletion
    for _ in range(2):
        for state in range(len(behind)):
            fitting = FITTING[state]
            inserted = NEXT[fitting][state]
            cost = INSERT + costs[inserted]
            if cost < costs[state] or (cost == costs[state] and edits[state][0] in "Krq"):
                costs[state] = cost
                edits[state], states[state] = ("i" if fitting == "u" else "j") + edits[inserted], states[inserted]
    least = min(costs)
    return _Step(tuple(cost - least for cost in costs), tuple(edits), tuple(states))


@lru_cache(maxsize=1)
def _vectors() -> list[tuple[int, ...]]:
    """All vectors that can stand between two turns: what any turns make of the costs at the end."""
    found = [END]
    for vector in found:
        for kind in "suaoSUAO":
            before = _step(vector, kind).before
            if before not in found:
                found.append(before)
    return found


def _heads(rows: dict) -> dict:
    """For each chunk, which vector stands at its beginning, for every vector that may stand at its end."""
    vectors = _vectors()
    out = []
    for kinds in rows["kinds"]:
        guess = [END]
        for kind in reversed(kinds):
            guess.append(_step(guess[-1], kind).before)
        heads = [vectors.index(guess[-1])]
        for vector in vectors[1:]:
            for kind, kept in zip(reversed(kinds), guess, strict=False):
                if vector == kept:
                    vector = guess[-1]
                    break
                vector = _step(vector, kind).before
            heads.append(vectors.index(vector))
        out.append(heads)
    return {"conv_id": rows["conv_id"], "chunk": rows["chunk"], "heads": out}


def _trace(rows: dict) -> dict:
    """The edits of each chunk from every state that it may begin in, and the state that it ends in."""
    vectors = _vectors()
    out: dict[str, list] = {name: [] for name in ("conv_id", "chunk", "state", "after", "cost", "edits", "row")}
    for conv_id, chunk, kinds, copies, row, last, end in zip(*rows.values(), strict=True):
        steps, vector = [], vectors[end]
        for kind in reversed(kinds):
            steps.append(_step(vector, kind))
            vector = steps[-1].before
        for begin in range(len(END)) if chunk else [0]:
            state, edits, cost = begin, [], 0
            for step, kind, more in zip(reversed(steps), kinds, copies, strict=True):
                edit = step.edits[state]
                state = step.states[state]
                cost += sum(map(_COSTS.__getitem__, edit)) + more * DELETE + (TRUNCATED if kind.isupper() and edit[-1] != "D" else 0)
                edits.append(edit + "D" * more)
            if last:
                missing = {1: "ij", 2: "j"}.get(state, "")
                edits[-1] += missing
                cost += INSERT * len(missing)
            for column, value in zip(out.values(), (conv_id, chunk, begin, state, cost, edits, row), strict=True):
                column.append(value)
    return out


_COSTS = {"K": 0, "r": REROLE, "q": REROLE, "D": DELETE, "i": INSERT, "j": INSERT}


def _traced(chunks: DataFrame) -> DataFrame:
    """Each chunk with its edits, from the state in which the chunk before it ends."""
    place = chunks.select("conv_id", "chunk")
    last = place.groupBy("conv_id").agg(F.max("chunk").alias("last"))
    long = last.where("last > 0")
    heads = map_slices(_of(chunks.select("conv_id", "chunk", "kinds"), long), _heads, "conv_id long, chunk long, heads array<int>")
    ends = heads.groupBy("conv_id").applyInPandas(_stitched_ends, "conv_id long, chunk long, last boolean, end int")
    ends = ends.select(F.col("conv_id").alias("of"), F.col("chunk").alias("nth"), "last", "end")
    known = chunks.join(ends, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("chunk") == F.col("nth")), "left").select(
        "conv_id", "chunk", "kinds", "copies", "row", F.coalesce("last", F.lit(True)).alias("last"), F.coalesce("end", F.lit(0)).alias("end")
    )
    schema = "conv_id long, chunk long, state int, after int, cost long, edits array<string>, row array<string>"
    traced = staged(map_slices(known, _trace, schema), "possible-edits")
    states = _of(traced.select("conv_id", "chunk", "state", "after"), long).groupBy("conv_id").applyInPandas(_stitched_states, "conv_id long, chunk long, state int")
    states = states.select(F.col("conv_id").alias("of"), F.col("chunk").alias("nth"), F.col("state").alias("begins"))
    same = F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("chunk") == F.col("nth")) & (F.col("state") == F.col("begins"))
    return traced.where("chunk = 0").unionAll(traced.where("chunk > 0").join(states, same, "left_semi"))


def _of(rows: DataFrame, some: DataFrame) -> DataFrame:
    return rows.join(some.select(F.col("conv_id").alias("some_id")), F.col("conv_id").eqNullSafe(F.col("some_id")), "left_semi")


def _stitched_ends(chunks: pd.DataFrame) -> pd.DataFrame:
    """The vector at the end of each chunk of one conversation: what its successor begins with."""
    chunks = chunks.sort_values("chunk", ascending=False)
    ends = [0]
    for heads in chunks["heads"].iloc[:-1]:
        ends.append(int(heads[ends[-1]]))
    return chunks[["conv_id", "chunk"]].assign(last=[True] + [False] * (len(ends) - 1), end=ends)


def _stitched_states(chunks: pd.DataFrame) -> pd.DataFrame:
    """The state in which each chunk of one conversation begins: where its predecessor ends."""
    after = dict(zip(zip(chunks["chunk"], chunks["state"], strict=True), chunks["after"], strict=True))
    first = chunks.drop_duplicates("chunk").sort_values("chunk")
    states = [0]
    for chunk in first["chunk"].iloc[:-1]:
        states.append(after[chunk, states[-1]])
    return first[["conv_id", "chunk"]].assign(state=states)


def _report(numbered: DataFrame, chunks: DataFrame, traced: DataFrame) -> DataFrame:
    is_blank = F.col("fault").eqNullSafe("blank")
    repeats = F.when(is_blank, 0).when(F.col("fault") == "duplicate", F.col("times")).otherwise(F.col("times") - 1)
    faults = numbered.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.countDistinct("turn"), F.lit(0)).alias("gaps"),
        F.sum(F.when(is_blank, F.col("times")).otherwise(0)).alias("blank"),
        F.sum(repeats).alias("duplicate"),
        F.count_if(F.col("fault") == "truncated").alias("truncated"),
    )
    edges = chunks.select(F.col("conv_id").alias("of"), (F.col("chunk") + 1).alias("nth"), F.element_at("initial", -1).alias("previous"))
    first = chunks.where("chunk > 0").join(edges, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("chunk") == F.col("nth")))
    between = first.select("conv_id", _illegal(F.array(F.concat("previous", F.get("initial", F.lit(0))))).alias("illegal"))
    # equal neighbours are never right, so each further copy of a row adds one
    count = F.size("initial") - 1
    pairs = F.zip_with(F.slice("initial", F.lit(1), count), F.slice("initial", F.lit(2), count), lambda a, b: F.concat(a, b))
    within = chunks.select("conv_id", (_illegal(pairs) + F.aggregate("copies", F.lit(0).cast("long"), lambda a, b: a + b)).alias("illegal"))
    illegal = within.unionAll(between).groupBy("conv_id").agg(F.sum("illegal").alias("illegal"))
    audit = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("chunk", "audit"))), lambda part: part["audit"]), "")
    audits = traced.select("conv_id", "chunk", "cost", F.translate(F.array_join("edits", ""), "rqij", "RRII").alias("audit"))
    audits = audits.groupBy("conv_id").agg(F.sum("cost").alias("cost"), audit.alias("audit"))
    return _with(_with(faults, illegal), audits)


def _illegal(pairs: Column) -> Column:
    return F.size(F.filter(pairs, lambda pair: ~pair.isin(*NEIGHBOURS))).cast("long")


def _with(report: DataFrame, more: DataFrame) -> DataFrame:
    more = more.withColumnRenamed("conv_id", "same_id")
    return report.join(more, F.col("conv_id").eqNullSafe(F.col("same_id"))).drop("same_id")


def _repaired(turns: DataFrame, traced: DataFrame) -> DataFrame:
    edits = traced.select("conv_id", "chunk", F.posexplode(F.arrays_zip("row", "edits")).alias("place", "turn"))
    edits = edits.select("conv_id", (F.col("chunk") * CHUNK + F.col("place")).alias("position"), F.col("turn.row").alias("edited_row"), F.replace("turn.edits", F.lit("D"), F.lit("")).alias("edit"))
    # one text for each distinct row; the join goes on with this partitioning
    texts = _identified(turns).groupBy("row").agg(F.first("role").alias("own_role"), F.first("text").alias("own_text"))
    joined = edits.where("edit != ''").join(texts, F.col("edited_row") == F.col("row"))
    parts = joined.select("conv_id", "position", F.posexplode(F.split("edit", "")).alias("part", "edit"), "own_role", "own_text").where("edit != ''")
    role = F.when(F.col("edit").isin("r", "i"), ROLES["u"]).when(F.col("edit").isin("q", "j"), ROLES["a"]).otherwise(F.col("own_role"))
    text = F.when(F.col("edit").isin("i", "j"), "").otherwise(F.col("own_text"))
    return parts.select("conv_id", "position", "part", role.alias("role"), text.alias("text"))
