"""A Merkle tree over a table, with a proof for every row.

A leaf is the SHA-256 of one row. Every tree (a source, say) joins its leaves three by three, in order,
until one node is left; the trees' own roots are joined likewise. A proof lists, from the leaf upwards,
the digests to the left and right of the way up: whoever holds a row and its proof can recompute the
root without the rest of the table.

A row's place in its tree, written in base 3, says where it hangs. Blocks of 243 leaves are rolled up
by grouping one digit away at a time, each node holding its children as structs; opening a finished
block again yields its leaves with the digests beside their way, without looking any up. What lies above
the blocks is a tree of their roots, built in the same way, so no task ever holds more than a block.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feedlens.llm.tables import free_name, stored

#: Children of a node.
FAN = 3
#: Levels of a block.
LEVELS = 5
#: Leaves of a full block.
WIDTH = FAN**LEVELS
DIGITS = [f"digit_{i}" for i in range(LEVELS)]
PROOF = "array<struct<left: string, right: string>>"


def row_digest(*values: Column) -> Column:
    """SHA-256 over values, each as its length in bytes, a colon and its text; ``-`` stands for null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, beside: F.sha2(F.concat(beside["left"], node, beside["right"]), 256))


def _in_order(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Adds each row's ``place`` (from 0) in its ``tree`` and the tree's ``size``; replaces ``tree`` by a number.

    The numbers ascend like the trees they stand for. Rows are sorted in parts; each part counts its rows per tree.
    """
    keys = ["tree", *order]
    parts = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("at", F.monotonically_increasing_id())
    laid = stored(parts, "manifest-order").select("tree", "digest", "item", "at", F.shiftright("at", 33).alias("part"))
    runs = laid.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    runs = runs.select(
        F.col("tree").alias("name"),
        F.col("part").alias("of"),
        F.min("first").over(tree).alias("number"),
        F.sum("n").over(tree).alias("size"),
        (F.sum("n").over(tree.orderBy("part")) - F.col("n") - F.col("first")).alias("shift"),
    )
    found = laid.join(runs, F.col("tree").eqNullSafe(F.col("name")) & (F.col("part") == F.col("of")))
    return found.select(F.col("number").alias("tree"), "size", (F.col("at") + F.col("shift")).alias("place"), "digest", "item")


def _roll_up(nodes: DataFrame) -> DataFrame:
    """One row per block: its tree, and its root as a struct of digest and children."""
    digits = [F.expr(f"cast(place div {FAN**i} % {FAN} as tinyint)").alias(d) for i, d in enumerate(DIGITS)]
    rows = nodes.select("tree", "size", F.expr(f"place div {WIDTH}").alias("block"), *digits, F.struct("digest", "item").alias("node"))
    rows = rows.repartition("tree", "block")  # holds for all groupings below
    for i, digit in enumerate(DIGITS):
        keys = ["tree", "size", "block", *DIGITS[i + 1 :]]
        rows = rows.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct(digit, "node"))).alias("children"))
        below = F.col("children.node.digest")
        digest = F.when(F.col("size") > FAN**i, F.sha2(F.array_join(below, ""), 256)).otherwise(below[0])
        rows = rows.select(*keys, F.struct(digest.alias("digest"), "children").alias("node"))
    return rows


def _open_up(blocks: DataFrame) -> DataFrame:
    """The leaves of blocks that know their own way to the root: ``item``, ``digest``, ``proof`` and ``tops``."""
    rows = blocks.select("size", "node", "proof", "tops")
    for i in reversed(range(LEVELS)):
        below = F.col("node.children.node.digest")

        def child(x: Column, at: Column) -> Column:
            left, right = F.slice(below, F.lit(1), at), F.slice(below, at + 2, F.lit(FAN))
            return F.struct(x["node"].alias("node"), F.array(F.struct(F.array_join(left, "").alias("left"), F.array_join(right, "").alias("right"))).alias("beside"))

        rows = rows.select("size", "proof", "tops", F.explode(F.transform("node.children", child)).alias("child"))
        proof = F.when(F.col("size") > FAN**i, F.concat("child.beside", "proof")).otherwise(F.col("proof"))
        rows = rows.select("size", "child.node", proof.alias("proof"), "tops")
    return rows.select("node.item", "node.digest", "proof", "tops")


def _prove(nodes: DataFrame, roots: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``nodes`` with their proofs; ``roots`` gives the proofs of the trees' roots."""
    blocks = stored(_roll_up(nodes), "manifest-blocks")
    size = F.expr(f"(size + {WIDTH - 1}) div {WIDTH}").alias("size")
    heads = blocks.select("tree", size, F.col("block").alias("place"), "node.digest", F.struct("tree", "block").alias("item"))
    whole = blocks.where("block > 0").isEmpty()
    above = roots(heads) if whole else _prove(heads, roots)
    return _open_up(blocks.join(above.select("item.*", "proof", "tops"), ["tree", "block"]))


def _prove_roots(heads: DataFrame) -> DataFrame:
    """Join the roots of all trees, in the order of the trees, into one tree."""
    roots = heads.select(F.lit(0).alias("tree"), F.col("tree").alias("number"), "digest", "item")

    def end(head: DataFrame) -> DataFrame:
        return head.select("item", F.array().cast(PROOF).alias("proof"), F.struct(F.col("digest").alias("root")).alias("tops"))

    proven = _prove(_in_order(roots, ["number"]), end)
    return proven.select("item", "proof", F.struct(F.col("digest").alias("subroot"), "tops.root").alias("tops"))


def prove(docs: DataFrame, columns: Sequence[str], tree: str = "source", order: str = "doc_id", keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of every row, and its ``leaf``, ``subroot``, ``root`` and ``proof``.

    ``columns`` make up the leaf. Rows of a tree ascend by ``order``, null first, equal ones by leaf; repeated
    rows are leaves of their own. Trees are ordered by name, null first. ``subroot`` is the root of
    the row's tree. An empty table has no rows and no root. A result column whose name is among
    ``keep`` gets an underscore.
    """
    kept = docs.select(*(F.col(f"`{c}`") for c in keep))
    leaves = docs.select(
        F.col(f"`{tree}`").alias("tree"),
        F.col(f"`{order}`").alias("order"),
        row_digest(*(F.col(f"`{c}`") for c in columns)).alias("digest"),
        F.struct(*(F.col(f"`{c}`") for c in keep)).alias("item"),
    )
    found = _prove(_in_order(stored(leaves, "manifest-leaves"), ["order", "digest"]), _prove_roots)
    results = {"leaf": "digest", "subroot": "tops.subroot", "root": "tops.root", "proof": "proof"}
    return found.select("item.*", *(F.col(path).alias(free_name(kept, name)) for name, path in results.items()))
