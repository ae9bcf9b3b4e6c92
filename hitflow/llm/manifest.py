"""A Merkle manifest of a table: one digest for all rows, and a proof for each row.

Every row is a leaf. The leaves of a tree stand in order; every RUN neighbours are hashed into one
parent, level by level, until one node is left. Changing, adding, dropping or moving any row changes
the root, and a row can be checked against the root with its proof alone.

A level is kept as one string of hex digests of equal width, so SQL substrings do all the work: a
parent is the hash of a substring, and the siblings of a node are the substrings to its left and
right. Leaves are dealt by position into aligned blocks of RUN ** 2, so a tree that holds a third of
all rows is spread like the others. The tops of the blocks are the leaves of the next round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitflow.llm.tables import saved, small_side

RUN = 16
BLOCK = RUN * RUN
#: Characters of a hex digest.
WIDTH = 64
_PATH = "array<struct<left: string, right: string>>"


def row_digest(*values: str | Column) -> Column:
    """SHA-256 of the values in order, each as its UTF-8 byte count, a colon and the value; null: ``-``.

    The counts keep neighbours apart: no two different rows have the same input.
    """
    parts = []
    for value in values:
        text = (F.col(value) if isinstance(value, str) else value).cast("string")
        size = F.octet_length(text).cast("string")
        parts.append(F.coalesce(F.concat(size, F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its siblings give."""
    return F.aggregate(
        path, leaf, lambda node, beside: F.sha2(F.concat(beside.left, node, beside.right), 256)
    )


def siblings(path: Column) -> Column:
    """The siblings of a path as one string, level by level, left to right."""
    return F.array_join(F.transform(path, lambda beside: F.concat(beside.left, beside.right)), "")


def _positions(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add ``position`` (from 0) and ``total`` in each ``tree``, without sorting a tree in one task."""
    index = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    # Saved before the ranges are sampled, so that leaves are hashed once. _row parts repeated rows.
    rows = saved(rows.withColumn("_row", F.monotonically_increasing_id()), "nodes")
    rows = rows.repartitionByRange("tree", *order, "_row").sortWithinPartitions("tree", *order, "_row")
    rows = saved(
        rows.drop("_row").withColumns({"_part": F.spark_partition_id(), "_index": index}), "ordered"
    )
    parts = rows.groupBy("tree", "_part").agg(F.count("*").alias("_rows"), F.min("_index").alias("_first"))
    whole = Window.partitionBy("tree")
    before = F.sum("_rows").over(whole.orderBy("_part")) - F.col("_rows")
    parts = saved(
        parts.select(
            "tree",
            "_part",
            (before - F.col("_first")).alias("_shift"),
            F.sum("_rows").over(whole).alias("total"),
        ),
        "part-sizes",
    )
    placed = rows.join(small_side(parts), ["tree", "_part"])
    return placed.withColumn("position", F.col("_index") + F.col("_shift")).drop(
        "_part", "_index", "_shift"
    )


def _parents(level: Column) -> Column:
    run = RUN * WIDTH
    runs = F.sequence(F.lit(0), F.floor((F.length(level) - 1) / run).cast("int"))
    return F.array_join(
        F.transform(runs, lambda k: F.sha2(F.substr(level, k * run + 1, F.lit(run)), 256)), ""
    )


def _blocks(nodes: DataFrame) -> DataFrame:
    """Blocks of the trees with their path to the top.

    nodes: tree, position, total, node and item. Returned: tree, block, items (slot, node, item), levels
    (those of the block that have parents), above (the path from the block's top) and root.
    """
    slot = F.pmod("position", F.lit(BLOCK)).cast("int").alias("slot")
    grouped = nodes.groupBy("tree", F.floor(F.col("position") / BLOCK).alias("block")).agg(
        F.sort_array(F.collect_list(F.struct(slot, "node", "item"))).alias("items"),
        F.first("total").alias("total"),
    )
    # A tree of one block ends where one node is left; blocks of larger trees all have the same height.
    more = F.col("total") > BLOCK
    blocks = (
        grouped.withColumn("first", F.array_join("items.node", ""))
        .withColumn("second", F.when(more | (F.length("first") > WIDTH), _parents(F.col("first"))))
        .withColumn("third", F.when(more | (F.length("second") > WIDTH), _parents(F.col("second"))))
        .select(
            "tree",
            "block",
            "total",
            "items",
            F.expr("CASE WHEN third IS NOT NULL THEN array(first, second) "
                   "WHEN second IS NOT NULL THEN array(first) ELSE array() END").alias("levels"),
            F.coalesce("third", "second", "first").alias("top"),
        )
    )
    blocks = saved(blocks, "blocks")
    tops = blocks.where(more).select(
        "tree",
        F.col("block").alias("position"),
        F.ceil(F.col("total") / BLOCK).alias("total"),
        F.col("top").alias("node"),
        F.struct("block").alias("item"),
    )
    if tops.isEmpty():
        above = F.array().cast(_PATH).alias("above")
        return blocks.select("tree", "block", "items", "levels", above, F.col("top").alias("root"))
    higher = saved(
        _paths(_blocks(tops)).select("tree", "item.block", F.col("path").alias("above"), "root"), "tops"
    )
    return blocks.join(small_side(higher, f"{RUN} * size(above)"), ["tree", "block"], "left").select(
        "tree",
        "block",
        "items",
        "levels",
        F.coalesce("above", F.array().cast(_PATH)).alias("above"),
        F.coalesce("root", "top").alias("root"),
    )


def _paths(blocks: DataFrame) -> DataFrame:
    """The nodes of :func:`_blocks`: tree, node, item, root, and path, the siblings up to the root."""

    def beside(level: Column, height: Column) -> Column:
        at = F.floor(F.col("one.slot") / F.pow(F.lit(RUN), height)).cast("int")
        left = F.pmod(at, F.lit(RUN))
        return F.struct(
            F.substr(level, (at - left) * WIDTH + 1, left * WIDTH).alias("left"),
            F.substr(level, (at + 1) * WIDTH + 1, (RUN - 1 - left) * WIDTH).alias("right"),
        )

    nodes = blocks.select("tree", "root", "levels", "above", F.explode("items").alias("one"))
    path = F.concat(F.transform("levels", beside), "above").alias("path")
    return nodes.select("tree", "one.node", "one.item", "root", path)


def merkle_proofs(
    rows: DataFrame, leaf: str = "leaf", tree: str = "source", order: str = "doc_id", into: str = "proof"
) -> DataFrame:
    """``rows`` and a new column ``into``: subroot, root, and the path of siblings from leaf to root.

    rows: ``leaf``, a hex SHA-256 such as :func:`row_digest` gives; ``tree``, a string that groups rows
    (null is a group); ``order``, their order in it. All columns are carried along, so they should be
    few and narrow, and of types that can be compared. The roots of the trees, null first and then
    by UTF-8 bytes, are the leaves of one more tree. Rows with equal ``order`` stand by leaf (null order first), and repeated
    rows are leaves of their own. A lone leaf is its own root with an empty path. An empty table gives
    an empty result.
    """
    nodes = rows.select(
        F.coalesce(F.concat(F.lit("="), F.col(tree).cast("string")), F.lit("")).alias("tree"),
        F.col(order).alias("place"),
        F.col(leaf).alias("node"),
        F.struct(*(F.col(c) for c in rows.columns)).alias("item"),
    )
    blocks = saved(_blocks(_positions(nodes, ["place", "node"]).drop("place")), "trees")
    roots = blocks.where("block = 0").select(
        F.lit("").alias("tree"),
        F.col("tree").alias("place"),
        F.col("root").alias("node"),
        F.struct("tree").alias("item"),
    )
    top = saved(
        _paths(_blocks(_positions(roots, ["place"]).drop("place"))).select(
            "item.tree", F.col("path").alias("last"), F.col("root").alias("top")
        ),
        "root-paths",
    )
    found = _paths(blocks.join(small_side(top, f"{RUN} * size(last)"), "tree").select(
        "tree", "items", "levels", F.concat("above", "last").alias("above"), F.struct("root", "top").alias("root")
    ))
    proof = F.struct(F.col("root.root").alias("subroot"), F.col("root.top").alias("root"), "path")
    return found.select("item.*", proof.alias(into))
