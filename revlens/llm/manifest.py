"""A Merkle manifest: one root digest for a dataset, and for every row the proof that it belongs.

Rows of a group (say, one language) form a hash tree over their order, and the groups' roots form
another. Each tree is dealt into blocks of neighbouring leaves whose size is a power of the fanout,
so a block is a whole subtree. The blocks then run a butterfly exchange: in every round, a block
swaps its subtree's digest with one block of each neighbouring subtree, and all of them hash the
shared parent themselves. After the last round every block holds the root and the upper part of
its rows' proofs; nothing has to be handed back down the tree.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm.storage import saved

PROOF = "array<struct<left:string,right:string>>"
#: A block has at most this many leaves; the exact size is a power of the fanout.
BLOCK_LEAVES = 1 << 13


def row_digest(*columns: str | Column) -> Column:
    """SHA-256 of a row's values, each as ``bytes:value``, or ``-`` where it is null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def fold_proof(digest: Column, proof: Column) -> Column:
    """The root that a leaf digest leads to with this proof."""
    return F.aggregate(proof, digest, lambda below, run: F.sha2(F.concat(run["left"], below, run["right"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all sibling digests of a proof, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda run: F.concat(run["left"], run["right"])), ""), 256)


def _numbered(leaves: DataFrame, block: int) -> DataFrame:
    """Leaves (``tree``, ``key``, ``digest``, ``row``) with their place in the tree, block and tree size.

    Rows are sorted over all partitions; a partition's first place follows from the number of
    rows before it, so no tree has to fit into one task.
    """
    dealt = leaves.repartitionByRange("tree", "key", "digest").sortWithinPartitions("tree", "key", "digest")
    dealt = saved(dealt.withColumn("at", F.monotonically_increasing_id()), "manifest/leaves").withColumn("part", F.shiftright("at", 33))
    parts = dealt.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    before = "sum(n) OVER (PARTITION BY tree ORDER BY part) - n - first AS shift"
    parts = parts.selectExpr("tree", "part", before, "sum(n) OVER (PARTITION BY tree) AS size")
    placed = dealt.join(parts, ["tree", "part"]).withColumn("place", F.col("at") + F.col("shift"))
    return placed.select("tree", F.expr(f"place div {block}").alias("block"), "place", "size", "digest", "row")


def _levels(digests: list[str], fanout: int, whole: bool, block: int) -> list[list[str]]:
    """Digests of a block, level by level, up to its own root; ``whole`` if it is the entire tree."""
    levels, width = [digests], 1
    while len(levels[-1]) > 1 if whole else width < block:
        below, width = levels[-1], width * fanout
        levels.append([sha256("".join(below[k : k + fanout]).encode()).hexdigest() for k in range(0, len(below), fanout)])
    return levels


def _block_roots(leaves: DataFrame, fanout: int, block: int) -> DataFrame:
    """``tree``, ``block``, number of ``blocks`` in the tree and the block's ``digest``."""

    def root(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        size = table["size"][0].as_py()
        top = _levels(table["digest"].to_pylist(), fanout, size <= block, block)[-1]
        return table.slice(0, 1).select(["tree", "block"]).append_column("blocks", pa.array([-(-size // block)])).append_column("digest", pa.array(top))

    slim = leaves.select("tree", "block", "place", "size", "digest")
    return slim.groupBy("tree", "block").applyInArrow(root, "tree string, block bigint, blocks bigint, digest string")


def _exchange(blocks: DataFrame, fanout: int) -> DataFrame:
    """Run the butterfly: every block ends with its tree's root as ``digest`` and its upper ``proof``."""
    blocks = saved(blocks.withColumn("proof", F.array().cast(PROOF)), "manifest/blocks")
    most, width = blocks.agg(F.max("blocks")).first()[0] or 0, 1
    while width < most:
        # subtrees of this round hold `width` blocks; a short last one serves several lanes per block
        own, lane = F.floor(F.col("block") / width), F.col("block") % width
        first = own - own % fanout
        last = F.least(first + fanout, F.ceil(F.col("blocks") / width)) - 1
        asks = blocks.withColumn("subtree", F.explode(F.sequence(first, last))).withColumn("own", own)
        held = F.least(F.lit(width), F.col("blocks") - F.col("subtree") * width)
        asks = asks.withColumn("partner", F.col("subtree") * width + lane % held).drop("digest")
        roots = blocks.select("tree", F.col("block").alias("partner"), "digest")
        swapped = asks.join(roots, ["tree", "partner"]).groupBy("tree", "block", "blocks", "proof").agg(
            F.array_sort(F.collect_list(F.struct("subtree", "digest"))).alias("run"), F.first("own").alias("own")
        )
        # a finished tree has one subtree left and is not hashed again
        going = F.col("blocks") > width
        side = lambda keep: F.array_join(F.transform(F.filter("run", keep), lambda r: r["digest"]), "")
        level = F.struct(side(lambda r: r["subtree"] < F.col("own")).alias("left"), side(lambda r: r["subtree"] > F.col("own")).alias("right"))
        blocks = saved(
            swapped.select(
                "tree", "block", "blocks",
                F.when(going, F.sha2(side(lambda r: F.lit(True)), 256)).otherwise(F.col("run")[0]["digest"]).alias("digest"),
                F.when(going, F.concat("proof", F.array(level))).otherwise(F.col("proof")).alias("proof"),
            ),
            "manifest/blocks",
        )
        width *= fanout
    return blocks


def _complete(leaves: DataFrame, blocks: DataFrame, fanout: int, block: int) -> DataFrame:
    """Join each leaf's path inside its block with the block's upper proof."""
    row_type = leaves.schema["row"].dataType.simpleString()
    carried = [c for c in blocks.columns if c not in ("tree", "block", "blocks", "proof")]

    def prove(table: pa.Table, upper: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        n, size = len(table), table["size"][0].as_py()
        left, right, places = [], [], []
        for level in _levels(table["digest"].to_pylist(), fanout, size <= block, block)[:-1]:
            places.append(len(left) + np.arange(n) // fanout ** len(places))
            for k in range(len(level)):
                start = k - k % fanout
                left.append("".join(level[start:k]))
                right.append("".join(level[k + 1 : start + fanout]))
        for run in upper["proof"][0].as_py():
            places.append(np.full(n, len(left)))
            left.append(run["left"])
            right.append(run["right"])
        order = pa.array(np.stack(places, axis=1).ravel() if places else np.zeros(0, np.int64))
        runs = pa.StructArray.from_arrays([pa.array(side, pa.string()).take(order) for side in (left, right)], names=["left", "right"])
        out = table.select(["row", "digest"])
        for name in carried:
            out = out.append_column("tree_" + name, pa.chunked_array([pa.repeat(upper[name][0], n)]))
        return out.append_column("proof", pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * len(places), pa.int32()), runs))

    schema = f"row {row_type}, digest string, " + "".join(f"tree_{c} string, " for c in carried) + f"proof {PROOF}"
    return leaves.groupBy("tree", "block").cogroup(blocks.groupBy("tree", "block")).applyInArrow(prove, schema)


def merkle_manifest(rows: DataFrame, digest: str, group: str, order: str, fanout: int = 2) -> DataFrame:
    """Prove every row's place in the dataset.

    ``rows`` has the leaf digest of each row (see ``row_digest``), the column that names its group
    and the one that orders the group. Select only the columns to keep: they come back in ``row``.
    With it come ``digest``, ``tree_digest`` (root of the row's group), ``root`` (of the dataset) and
    ``proof``: per level, the digests to the left and to the right in the row's run of ``fanout``
    nodes. A short last run is hashed too, even if it holds one node. Groups are ordered by their
    text, with null as a group of its own before all others; null order values come first, and ties
    are ordered by digest, so repeated rows keep separate leaves. An empty table has no proofs.
    """
    block = fanout
    while block * fanout <= BLOCK_LEAVES:
        block *= fanout
    # groups are compared as text; the prefix keeps null apart from the empty text
    tree = F.coalesce(F.concat(F.lit("."), F.col(group).cast("string")), F.lit(""))
    leaves = _numbered(rows.select(tree.alias("tree"), F.col(order).alias("key"), F.col(digest).alias("digest"), F.struct("*").alias("row")), block)
    blocks = _exchange(_block_roots(leaves, fanout, block), fanout)

    trees = blocks.where("block = 0").select(F.lit("").alias("tree"), F.col("tree").alias("key"), "digest", F.struct("tree").alias("row"))
    trees = _numbered(trees, block)
    top = _complete(trees, _exchange(_block_roots(trees, fanout, block), fanout), fanout, block)
    top = saved(top.select("row.tree", F.col("tree_digest").alias("root"), F.col("proof").alias("above")), "manifest/trees")
    blocks = blocks.join(top, "tree").select("tree", "block", "digest", "root", F.concat("proof", "above").alias("proof"))
    return _complete(leaves, blocks, fanout, block).withColumnRenamed("tree_root", "root")
