"""Updates of a Merkle tree after writes: only blocks with changed nodes are hashed again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logscope.operators.merkle import MerkleTree, Round, fold_levels, top_level_for
from logscope.session import staged

CHANGES = "level int, idx bigint, old_hash string, new_hash string"


def update_tree(tree: MerkleTree, changed: DataFrame, n_leaves: int) -> tuple[MerkleTree, DataFrame]:
    """The tree after some leaves changed or were added, and all nodes that are new or have another hash.

    ``changed`` has ``key, idx, old_hash, new_hash``, one row per changed leaf, ``old_hash`` null for added
    ones, which follow the old leaves without a gap; ``n_leaves`` counts all. No leaf goes away. Each
    round joins the changed nodes with the blocks they lie in, so its work grows with the changes,
    not with the tree. The changes are ``(level, idx, old_hash, new_hash)``.
    """
    kept = tree.leaves.join(changed.select("idx"), "idx", "left_anti").select("key", "idx", "hash")
    leaves = kept.unionByName(changed.select("key", "idx", F.col("new_hash").alias("hash")))
    top, bits = top_level_for(n_leaves), tree.block_bits
    updated = MerkleTree(leaves=leaves, n_leaves=n_leaves, top_level=top, block_bits=bits)
    found = changed.select(F.lit(0).alias("level"), "idx", "old_hash", "new_hash")
    # a tree of one leaf has no blocks yet: then that leaf takes part, changed or not
    nodes = changed.select("idx", F.col("new_hash").alias("hash")) if tree.rounds else leaves.select("idx", "hash")
    for number, level in enumerate(range(0, top, bits)):
        depth = min(bits, top - level)
        before = tree.rounds[number] if number < len(tree.rounds) else None
        touched = nodes.groupBy(F.shiftright("idx", bits).alias("blk")).agg(
            F.map_from_entries(F.collect_list(F.struct(F.col("idx").bitwiseAND(F.lit((1 << bits) - 1)).cast("int"), "hash"))).alias("changes")
        )
        if before is None:
            known = touched.withColumn("old", F.lit(None).cast("array<array<string>>"))
        else:
            old = before.blocks.select("blk", F.col("levels").alias("old"))
            # where the tree grows upwards, what goes on is the one block of its last round, changed or not
            grows = top > tree.top_level and number == len(tree.rounds) - 1
            known = touched.join(old, "blk", "full" if grows else "left")
        blocks = staged(known.select("blk", "old", fold_levels(_merged(F.get("old", F.lit(0)), F.col("changes")), depth).alias("levels")), "updated-blocks")
        found = found.unionByName(_differences(blocks, level, depth, bits))
        fresh = blocks.select("blk", "levels")
        rest = None if before is None else before.blocks.join(fresh.select("blk"), "blk", "left_anti")
        updated.rounds.append(Round(level, depth, fresh if rest is None else rest.select("blk", "levels").unionByName(fresh)))
        nodes = blocks.select(F.col("blk").alias("idx"), F.get(F.element_at("levels", -1), F.lit(0)).alias("hash"))
    return updated, found


def _merged(old: Column, changes: Column) -> Column:
    """A block's nodes with the changed ones put in; added ones extend it."""
    changes = F.coalesce(changes, F.create_map().cast("map<int,string>"))
    size = F.greatest(F.size(F.coalesce(old, F.array().cast("array<string>"))), F.coalesce(F.array_max(F.map_keys(changes)), F.lit(-1)) + 1)
    return F.transform(F.sequence(F.lit(0), size - 1), lambda place: F.coalesce(F.try_element_at(changes, place), F.get(old, place)))


def _differences(blocks: DataFrame, level: int, depth: int, bits: int) -> DataFrame:
    """The nodes above the gathered ones that have no equal in the old block."""

    def compared(k: int) -> Column:
        return F.transform(
            F.get("levels", F.lit(k)),
            lambda node, place: F.struct(
                F.lit(level + k).alias("level"), (F.shiftleft("blk", bits - k) + place).alias("idx"), F.get(F.get("old", F.lit(k)), place).alias("old_hash"), node.alias("new_hash")
            ),
        )

    levels = F.array(*map(compared, range(1, depth + 1)))
    nodes = blocks.select(F.explode(F.flatten(levels)).alias("node")).select("node.*")
    return nodes.where(~F.col("old_hash").eqNullSafe(F.col("new_hash")))
