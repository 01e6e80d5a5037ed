"""Merkle manifest of a dataset: one hash for every document, every source and the whole.

The documents of a source are the leaves of a tree in which runs of three nodes are hashed to one;
the roots of all sources are the leaves of a last tree. Whoever has a document, its siblings and the
root can tell whether the document is unchanged.

The trees are built by blocks of 243 nodes. A block keeps each of its levels as one string of
joined hashes, so a parent is the hash of a substring of fixed width, and the siblings of a node
are what stands before and after it in that substring. The blocks' last nodes are the leaves of the
next round.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logscope.operators.numbering import dense_index, index_within
from logscope.session import staged

#: Nodes that have a parent in common, and levels that one block folds.
RUN = 3
LEVELS = 5
#: Characters of one hash.
WIDTH = 64

PROOF = "array<struct<before:string,after:string>>"


def document_hash(doc_id: Column, source: Column, lang: Column, n_chars: Column, text: Column) -> Column:
    """The hash of a document: every value with its length in bytes, or ``-`` for null."""

    def value(column: Column) -> Column:
        column = column.cast("string")
        return F.coalesce(F.concat(F.octet_length(column).cast("string"), F.lit(":"), column), F.lit("-"))

    return F.sha2(F.concat(*(value(column) for column in (doc_id, source, lang, n_chars, text))), 256)


def dataset_manifest(docs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per document: ``doc_id``, ``leaf``, ``subroot``, ``root`` and ``proof``, and columns to ``keep``.

    ``leaf`` is the document's hash, ``subroot`` the root of its source and ``root`` that of the whole
    table. ``proof`` lists the siblings from the leaf up, hashes joined, by whether they stand before
    or after; see :func:`folded`. Null is a source, too. Documents of a source are in order of
    doc_id, null first, and of their hashes where ids repeat; repeated rows are leaves of their own.
    An empty table has no rows. Other columns are ignored.
    """
    leaf = document_hash(*(docs[name] for name in ("doc_id", "source", "lang", "n_chars", "text")))
    kept = F.struct(docs["doc_id"], *(docs[name] for name in keep))
    leaves = index_within(docs.select(docs["source"].alias("tree"), docs["doc_id"].alias("id"), leaf.alias("hash"), kept.alias("kept")), "tree", [F.col("id"), F.col("hash")])
    sources = _rounds(leaves)

    subroots = sources[-1].select(F.col("tree").alias("source"), _top().alias("hash"))
    whole = _rounds(dense_index(subroots, [F.col("source")]).select(F.lit("").alias("tree"), "idx", "hash", F.struct("source").alias("kept")))
    top = whole[-1].select("tree", F.col("blk").alias("idx"), F.array().cast(PROOF).alias("proof"), F.struct(_top().alias("root")).alias("roots"))

    proved = _proved(whole, top)
    per_source = proved.select(
        F.col("kept.source").alias("tree"), F.lit(0).cast("long").alias("idx"), "proof", F.struct("roots.root", F.col("hash").alias("subroot")).alias("roots")
    )
    return _proved(sources, per_source).select("kept.doc_id", F.col("hash").alias("leaf"), "roots.subroot", "roots.root", "proof", *(F.col("kept")[name].alias(name) for name in keep))


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its siblings; the trusted one only if the leaf is unchanged."""
    return F.aggregate(proof, leaf, lambda node, run: F.sha2(F.concat(run["before"], node, run["after"]), 256))


def siblings_hash(proof: Column) -> Column:
    """One hash of all siblings of a proof, level by level and left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda run: F.concat(run["before"], run["after"])), ""), 256)


def _rounds(nodes: DataFrame) -> list[DataFrame]:
    """Blocks ``(tree, blk, members, levels)`` of all trees over ``(tree, idx, hash, kept)``, from the leaves up."""
    rounds = []
    while True:
        members = F.array_sort(F.collect_list(F.struct("idx", "hash", "kept")))
        blocks = nodes.groupBy("tree", F.floor(F.col("idx") / RUN**LEVELS).alias("blk")).agg(members.alias("members"))
        level = F.array_join(F.transform("members", lambda node: node["hash"]), "")
        # a block that begins a tree and has no others ends with its root; all others have the same height
        levels = F.aggregate(
            F.sequence(F.lit(1), F.lit(LEVELS)),
            F.array(level),
            lambda done, _: F.when((F.col("blk") > 0) | (F.length(F.element_at(done, -1)) > WIDTH), F.concat(done, F.array(_parents(F.element_at(done, -1))))).otherwise(done),
        )
        rounds.append(staged(blocks.select("tree", "blk", "members", levels.alias("levels")), "manifest-blocks"))
        if rounds[-1].where("blk > 0").isEmpty():
            return rounds
        nodes = rounds[-1].select("tree", F.col("blk").alias("idx"), _top().alias("hash"), F.lit(None).cast("int").alias("kept"))


def _parents(level: Column) -> Column:
    """The next level: the hash of each run."""
    last = F.floor((F.length(level) - 1) / (RUN * WIDTH)).cast("int")
    return F.array_join(F.transform(F.sequence(F.lit(0), last), lambda k: F.sha2(F.substring(level, k * (RUN * WIDTH) + 1, F.lit(RUN * WIDTH)), 256)), "")


def _top() -> Column:
    return F.element_at("levels", -1)


def _proved(rounds: list[DataFrame], above: DataFrame) -> DataFrame:
    """Every leaf ``(tree, idx, hash, kept)`` with its whole ``proof`` and its ``roots``.

    ``above`` continues the proofs from each tree's root on. Blocks are joined before their nodes are
    taken apart, so a large tree means many keys, not one large one.
    """
    for blocks in reversed(rounds):
        upper = above.select(F.col("tree").alias("upper_tree"), F.col("idx").alias("upper_idx"), F.col("proof").alias("upper"), "roots")
        joined = blocks.join(upper, F.col("tree").eqNullSafe(F.col("upper_tree")) & (F.col("blk") == F.col("upper_idx")))
        nodes = joined.select("tree", "levels", "upper", "roots", F.posexplode("members").alias("place", "node"))
        above = nodes.select("tree", "node.*", F.concat(_siblings(F.col("place")), F.col("upper")).alias("proof"), "roots")
    return above


def _siblings(place: Column) -> Column:
    """What stands before and after the node at ``place``, and after its ancestors, in their runs."""

    def run(k: int) -> Column:
        level, at = F.get("levels", k), F.floor(place / RUN**k).cast("int")
        nth = at % RUN
        before = F.substring(level, (at - nth) * WIDTH + 1, nth * WIDTH)
        after = F.substring(level, (at + 1) * WIDTH + 1, (RUN - 1 - nth) * WIDTH)
        return F.when(F.size("levels") > k + 1, F.struct(before.alias("before"), after.alias("after")))

    return F.filter(F.array(*(run(k) for k in range(LEVELS))), lambda found: found.isNotNull())
