"""Merkle tree over a table's values, with inclusion proofs and verification.

Tree rules: leaves are the SHA-256 digests of the values, numbered 0..n-1 in insertion
order. Node ``j`` of level ``l+1`` is SHA-256 of the raw 32-byte digests of level-``l``
nodes ``2j`` then ``2j+1``; when ``2j+1`` does not exist, node ``2j`` moves up unchanged
(and adds no proof step). Levels stop at the first level with one node, the root. Leaves
and inner nodes carry no distinguishing prefix.

A proof shows that a digest sits at a leaf position of the tree, not that it belongs to
a key: checking a key's value also trusts the published key-to-position table.

Building level by level would take one shuffle per level. Instead, aligned blocks of
``2**block_bits`` nodes are gathered into one array each (a bounded group) and folded
``block_bits`` levels at once with higher-order functions, so a billion leaves take three
rounds. Block alignment makes the in-block pairing equal the global one, since every
block starts at a multiple of ``2**block_bits``. Each round's block table is written to
the shared work folder and read back, which cuts the lineage between rounds.
Proofs are assembled the same way: the in-block steps come from the arrays, and the
steps above a block are the proof of the block's root in the next round, joined on the
block number (each joined key is shared by at most ``2**block_bits`` rows).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logscope.functions.hashing import pair_digest, text_digest
from logscope.operators.joins import lookup_join, requested
from logscope.operators.numbering import dense_index
from logscope.session import staged

BLOCK_BITS = 10
PROOF_TYPE = "array<struct<level:int,side:string,hash:string>>"


def top_level_for(n_leaves: int) -> int:
    """Level of the root: ceil(log2 n), and 0 for a single leaf."""
    return 0 if n_leaves <= 1 else (n_leaves - 1).bit_length()


def merkle_leaves(df: DataFrame, key: str, value: str, order: list[Column]) -> DataFrame:
    """``(key, idx, hash)``: each value hashed and numbered 0..n-1 in ``order``.

    ``order`` must be a total order (add the key as the last tie-break). Non-string
    values should be cast to text explicitly by the caller, since text forms differ
    between systems.
    """
    # Values are hashed before numbering, so the numbering's checkpoint holds 64-character
    # digests, not the values themselves.
    hashed = df.select(F.col(key).alias("key"), text_digest(F.col(value)).alias("hash"), *order)
    return dense_index(hashed, order).select("key", "idx", "hash")


def _fold_level(prev: Column) -> Column:
    """The next level of one block: pairs hashed, an unpaired last node moved up as is."""
    size = F.size(prev)
    parents = F.sequence(F.lit(0), F.shiftright(size + 1, 1) - 1)
    return F.transform(
        parents,
        lambda j: F.when(2 * j + 1 < size, pair_digest(F.get(prev, 2 * j), F.get(prev, 2 * j + 1))).otherwise(
            F.get(prev, 2 * j)
        ),
    )


def fold_levels(nodes: Column, depth: int) -> Column:
    """The levels of one block, from its gathered ``nodes`` up."""
    # One expression folds all levels: each step appends the parents of the last level.
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(depth)),
        F.array(nodes),
        lambda acc, _: F.concat(acc, F.array(_fold_level(F.element_at(acc, -1)))),
    )


def _level_of(k: int) -> Column:
    """Level ``k`` (0 = the gathered nodes) of a block's ``levels`` column."""
    return F.get(F.col("levels"), k)


@dataclass
class Round:
    level: int  # level of the nodes gathered into blocks
    depth: int  # levels folded inside each block
    blocks: DataFrame  # blk, levels: level arrays of the block, from the gathered level up


@dataclass
class MerkleTree:
    """A built tree: its leaves, size, and the stored block tables of each round."""

    leaves: DataFrame
    n_leaves: int
    top_level: int
    block_bits: int
    rounds: list[Round] = field(default_factory=list)

    def nodes(self) -> DataFrame:
        """Every node ``(level, idx, hash)``, level 0 (the leaves) up to the root."""
        out = self.leaves.select(F.lit(0).alias("level"), "idx", "hash")
        for r in self.rounds:
            parts = []
            for k in range(1, r.depth + 1):
                base = F.shiftleft(F.col("blk"), self.block_bits - k)
                parts.append(
                    F.transform(
                        _level_of(k),
                        lambda h, q: F.struct(
                            F.lit(r.level + k).alias("level"), (base + q).alias("idx"), h.alias("hash")
                        ),
                    )
                )
            exploded = r.blocks.select(F.explode(F.concat(*parts)).alias("n"))
            out = out.unionByName(exploded.select("n.level", "n.idx", "n.hash"))
        return out.select(F.col("level").cast("int"), F.col("idx").cast("bigint"), "hash")

    def root(self) -> DataFrame:
        """One row ``(root, n_leaves, top_level)``; no row for an empty table."""
        if self.n_leaves == 0:
            source = self.leaves.select(F.col("hash").alias("root")).limit(0)
        elif not self.rounds:
            source = self.leaves.where(F.col("idx") == 0).select(F.col("hash").alias("root"))
        else:
            last = self.rounds[-1]
            source = last.blocks.select(F.get(_level_of(last.depth), 0).alias("root"))
        return source.select(
            "root",
            F.lit(self.n_leaves).cast("bigint").alias("n_leaves"),
            F.lit(self.top_level).cast("int").alias("top_level"),
        )

    def proofs(self) -> DataFrame:
        """``(idx, proof)`` for every leaf: sibling steps from the leaf up, level ascending."""
        if not self.rounds:
            return self.leaves.select("idx", F.array().cast(PROOF_TYPE).alias("proof"))
        return self._proofs_from(0)

    def _proofs_from(self, first: int) -> DataFrame:
        """``(idx, proof)`` of every node that round ``first`` gathered into blocks."""
        full = None
        for r in reversed(self.rounds[first:]):
            blocks = r.blocks.withColumn("_above", F.array().cast(PROOF_TYPE))
            if full is not None:
                # joined while a block is still one row: its nodes are far smaller than their proofs
                blocks = r.blocks.join(full.select(F.col("idx").alias("blk"), F.col("proof").alias("_above")), "blk")
            full = _proofs_in_blocks(r, blocks, self.block_bits)
        return full

    def verify(self, digests: DataFrame, digest: str, trusted_root: str, out: str = "verified") -> DataFrame:
        """``digests`` with whether each one, at its leaf position ``idx``, leads to ``trusted_root``.

        Digests travel to the block of their leaf and are folded there with the block's own nodes,
        then with the steps above, which the whole block shares: no proof per leaf is stored or
        shuffled. A null position or digest is not verified.
        """
        if not self.rounds:
            return digests.withColumn(out, verified(F.when(F.col("idx") == 0, F.col(digest)), F.array().cast(PROOF_TYPE), trusted_root))
        first = self.rounds[0]
        blocks = first.blocks.withColumn("_above", F.array().cast(PROOF_TYPE))
        if len(self.rounds) > 1:
            above = self._proofs_from(1).select(F.col("idx").alias("blk"), F.col("proof").alias("_above"))
            blocks = first.blocks.join(above, "blk")
        # rows without a position belong to no block; negative numbers spread them over all tasks
        block = F.coalesce(F.shiftright("idx", self.block_bits), -1 - F.pmod(F.xxhash64(*digests.columns), F.lit(1 << 30)))
        place = F.col("idx").bitwiseAND(F.lit((1 << self.block_bits) - 1))
        proof = F.concat(_steps_in_block(first, place), F.col("_above"))
        placed = digests.withColumn("blk", block).join(blocks, "blk", "left")
        return placed.select(*digests.columns, verified(F.col(digest), proof, trusted_root).alias(out))


def _steps_in_block(r: Round, place: Column) -> Column:
    """The proof steps inside its block of the node at ``place`` there, from round ``r``'s ``levels``."""

    def step(k: int) -> Column:
        j = F.shiftright(place, k)
        sibling = j.bitwiseXOR(F.lit(1)).cast("int")
        level_k = _level_of(k)
        return F.when(
            sibling < F.size(level_k),
            F.struct(
                F.lit(r.level + k).cast("int").alias("level"),
                F.when(j % 2 == 1, F.lit("left")).otherwise(F.lit("right")).alias("side"),
                F.get(level_k, sibling).alias("hash"),
            ),
        )

    return F.filter(F.array(*[step(k) for k in range(r.depth)]), lambda s: s.isNotNull())


def _proofs_in_blocks(r: Round, blocks: DataFrame, block_bits: int) -> DataFrame:
    """``(idx, proof)`` of every node gathered in round ``r``, from its blocks with the steps ``_above`` them."""
    positions = F.sequence(F.lit(0), F.size(_level_of(0)) - 1)
    steps = F.transform(positions, lambda p: _steps_in_block(r, p))
    exploded = blocks.select("blk", "_above", F.posexplode(steps).alias("p", "steps"))
    idx = F.shiftleft("blk", block_bits) + F.col("p")
    return exploded.select(idx.cast("bigint").alias("idx"), F.concat("steps", "_above").cast(PROOF_TYPE).alias("proof"))


def build_tree(leaves: DataFrame, block_bits: int = BLOCK_BITS) -> MerkleTree:
    """Builds the tree over ``leaves`` ``(key, idx, hash)`` with dense ``idx`` 0..n-1."""
    if not 1 <= block_bits <= 16:
        raise ValueError("block_bits must be between 1 and 16")
    n = leaves.count()
    top = top_level_for(n)
    tree = MerkleTree(leaves=leaves, n_leaves=n, top_level=top, block_bits=block_bits)
    nodes = leaves.select("idx", "hash")
    level = 0
    while level < top:
        depth = min(block_bits, top - level)
        grouped = nodes.groupBy(F.shiftright(F.col("idx"), block_bits).alias("blk")).agg(
            F.array_sort(F.collect_list(F.struct("idx", "hash"))).alias("_nodes")
        )
        levels = fold_levels(F.transform("_nodes", lambda x: x["hash"]), depth)
        blocks = staged(grouped.select("blk", levels.alias("levels")), "merkle-blocks")
        tree.rounds.append(Round(level=level, depth=depth, blocks=blocks))
        nodes = blocks.select(F.col("blk").alias("idx"), F.get(_level_of(depth), 0).alias("hash"))
        level += depth
    return tree


def group_roots(leaves: DataFrame, group: str, block_bits: int = BLOCK_BITS) -> DataFrame:
    """``(group, n_leaves, root)``: a tree of its own over each group's leaves ``(group, idx, hash)``.

    ``idx`` is dense within the group. All trees grow together: each round folds aligned blocks of
    every group, so a million small groups take one round and a large group is split over many
    tasks. A group that is down to one node passes through unchanged, as an unpaired node does.
    """
    nodes = leaves.select(group, "idx", "hash", F.lit(1).cast("bigint").alias("n_leaves"))
    while True:
        grouped = nodes.groupBy(group, F.shiftright("idx", block_bits).alias("blk")).agg(
            F.array_sort(F.collect_list(F.struct("idx", "hash"))).alias("_nodes"), F.sum("n_leaves").alias("n_leaves")
        )
        folded = F.aggregate(
            F.sequence(F.lit(1), F.lit(block_bits)), F.transform("_nodes", lambda x: x["hash"]), lambda level, _: _fold_level(level)
        )
        nodes = staged(grouped.select(group, F.col("blk").alias("idx"), F.get(folded, 0).alias("hash"), "n_leaves"), "group-blocks")
        if nodes.where("idx > 0").isEmpty():
            return nodes.select(group, "n_leaves", F.col("hash").alias("root"))


def fold_proof(value_hash: Column, proof: Column) -> Column:
    """The root implied by a digest and its proof (left steps hash on the left)."""
    return F.aggregate(
        proof,
        value_hash,
        lambda h, s: F.when(s["side"] == "left", pair_digest(s["hash"], h)).otherwise(pair_digest(h, s["hash"])),
    )


def verified(value_hash: Column, proof: Column, trusted_root: str) -> Column:
    """True when folding the proof over the digest gives ``trusted_root``; false on any null."""
    if trusted_root is None:
        raise ValueError("a trusted root is required")
    ok = value_hash.isNotNull() & proof.isNotNull() & (fold_proof(value_hash, proof) == F.lit(trusted_root))
    return F.coalesce(ok, F.lit(False))


def leaf_index(leaves: DataFrame, requests: DataFrame, req_key: str = "req_key",
               keep: tuple[str, ...] = ("request_id",)) -> DataFrame:
    """The leaf position of each requested key, null when it has no leaf."""
    asked = requests.select(*keep, req_key)
    answered = lookup_join(asked, requested(leaves.select("key", "idx"), "key", asked, req_key), req_key, "key")
    return answered.select(*keep, req_key, "idx")


def audit(store: DataFrame, leaves: DataFrame, tree: MerkleTree, trusted_root: str | None) -> DataFrame:
    """Every key of the tree or the store as ``verified``, ``modified``, ``missing`` or ``unexpected``.

    Keys on both sides are checked by folding the stored digest up the tree to
    ``trusted_root``, so rewriting both a value and its leaf is still caught. Keys are
    unique on both sides and a block has few leaves, so no join is skewed.
    """
    both = leaves.select("key", "idx").join(store.select("key", "value_hash"), "key", "full")
    # Without a root the tree is empty, so every key found is in the store only.
    checked = both.withColumn("ok", F.lit(False)) if trusted_root is None else tree.verify(both, "value_hash", trusted_root, "ok")
    status = (
        F.when(F.col("idx").isNull(), F.lit("unexpected"))
        .when(F.col("value_hash").isNull(), F.lit("missing"))
        .when(F.col("ok"), F.lit("verified"))
        .otherwise(F.lit("modified"))
    )
    return checked.select("key", status.alias("status"))


# Upper tree levels with at most this many nodes in total are broadcast when proofs are
# looked up: every request shares these few nodes, so a shuffle join on them would put
# most requests into a handful of tasks. 2**17 nodes of 64 characters is about 10 MB.
BROADCAST_NODES = 1 << 17


def proofs_for(nodes: DataFrame, indexes: DataFrame, n_leaves: int, broadcast_nodes: int = BROADCAST_NODES) -> DataFrame:
    """``(idx, proof)`` for each distinct leaf position in ``indexes`` (column ``idx``).

    Reads the published tree ``(level, idx, hash)``: the sibling of leaf ``i`` at level
    ``l`` is node ``(i >> l) ^ 1``, absent for a promoted node. Work is proportional to the
    number of requested leaves times the tree height, not to the size of the tree. Levels
    small enough to fit ``broadcast_nodes`` in total are broadcast; the lower levels, where
    each node is the sibling of few leaves, are joined with a shuffle.
    """
    top = top_level_for(n_leaves)
    wanted = indexes.select(F.col("idx").cast("bigint").alias("idx")).where(F.col("idx").isNotNull()).distinct()
    if top == 0:
        return wanted.select("idx", F.array().cast(PROOF_TYPE).alias("proof"))
    steps = wanted.select("idx", F.explode(F.sequence(F.lit(0), F.lit(top - 1))).alias("_level"))
    steps = steps.withColumn("_node", F.expr("shiftright(idx, _level)")).withColumn(
        "_sibling", F.col("_node").bitwiseXOR(F.lit(1))
    )
    found = _with_hashes(steps, nodes, n_leaves, broadcast_nodes).select(
        "idx",
        F.struct(
            F.col("_level").cast("int").alias("level"),
            F.when(F.col("_node") % 2 == 1, F.lit("left")).otherwise(F.lit("right")).alias("side"),
            F.col("hash").alias("hash"),
        ).alias("step"),
    )
    proofs = found.groupBy("idx").agg(F.array_sort(F.collect_list("step")).alias("proof"))
    return wanted.join(proofs, "idx", "left").select(
        "idx", F.coalesce(F.col("proof"), F.array().cast(PROOF_TYPE)).cast(PROOF_TYPE).alias("proof")
    )


def _with_hashes(steps: DataFrame, nodes: DataFrame, n_leaves: int, broadcast_nodes: int) -> DataFrame:
    """``steps`` with the ``hash`` of the node ``_sibling`` of ``_level``, without those that don't exist."""
    top = top_level_for(n_leaves)
    sizes = [-(-n_leaves // (1 << lv)) for lv in range(top + 1)]
    first_broadcast = top
    while first_broadcast > 0 and sum(sizes[first_broadcast - 1:top]) <= broadcast_nodes:
        first_broadcast -= 1
    tree = nodes.select(F.col("level").cast("int").alias("_level"), F.col("idx").alias("_sibling"), "hash")
    keys = ["_level", "_sibling"]
    low = steps.where(F.col("_level") < first_broadcast).join(tree.where(F.col("_level") < first_broadcast), keys)
    upper_levels = tree.where((F.col("_level") >= first_broadcast) & (F.col("_level") < top))
    high = steps.where(F.col("_level") >= first_broadcast).join(F.broadcast(upper_levels), keys)
    return low.unionByName(high)


def shared_proofs(nodes: DataFrame, leaves: DataFrame, n_leaves: int, group: str, broadcast_nodes: int = BROADCAST_NODES) -> DataFrame:
    """``(group, level, idx, hash)``: the nodes that lead from all leaves of a group to the root.

    ``leaves`` has ``group`` and ``idx``. What can be computed from the group's own leaves is left out, so
    the rows are fewer than those of separate proofs, and none can be spared.
    """
    top = top_level_for(n_leaves)
    levels = F.explode(F.sequence(F.lit(0), F.lit(top - 1)) if top else F.array().cast("array<int>")).alias("_level")
    # paths meet on their way up; equal nodes are merged before they are shuffled
    covered = leaves.select(group, "idx", levels).select(group, "_level", F.expr("shiftright(idx, _level)").alias("_sibling")).distinct()
    siblings = covered.withColumn("_sibling", F.col("_sibling").bitwiseXOR(F.lit(1)))
    needed = siblings.join(covered, [group, "_level", "_sibling"], "left_anti")
    found = _with_hashes(needed, nodes, n_leaves, broadcast_nodes)
    return found.select(group, F.col("_level").alias("level"), F.col("_sibling").alias("idx"), "hash")
