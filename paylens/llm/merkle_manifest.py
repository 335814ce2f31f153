"""Merkle manifest of a dataset: one root digest for all rows, and for every row the proof that it belongs to it.

Rows are leaves of a tree per group; the groups' roots are the leaves of a last tree. A tree joins every
``FAN_OUT`` consecutive nodes into one until a single node remains. Nodes are appended in order, one after
another. Each open subtree keeps the partial witnesses of its leaves, and a run that completes extends them
by the siblings they were missing. Spark splits the nodes into aligned blocks of a few thousand and appends each block
by itself; the blocks' roots are then appended in the same way, so no task ever holds more than a block.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylens.operators.common import materialize

FAN_OUT = 8
BLOCK_LEVELS = 4
STEP = "struct<before:string,after:string>"


def digest(*columns: Column | str) -> Column:
    """Lower-case hex SHA-256 of the columns' texts in a row."""
    return F.sha2(F.concat(*columns), 256)


def field(column: Column | str) -> Column:
    """A value as text that can't run into its neighbours: its length in bytes, a colon, the value; ``-`` if null."""
    text = F.col(column).cast("string") if isinstance(column, str) else column.cast("string")
    return F.when(text.isNull(), "-").otherwise(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text))


def tree_levels(nodes: int) -> int:
    """How often ``nodes`` nodes are joined until one remains."""
    levels = 0
    while nodes > 1:
        nodes, levels = -(-nodes // FAN_OUT), levels + 1
    return levels


class Witnesses:
    """A tree that grows by appending nodes and knows the witness of every leaf so far.

    ``levels`` is the height at which appending stops. ``paths[i]`` lists, from leaf i upwards, what stands
    before and after its ancestor in each completed run; the runs still open are missing until they complete.
    """

    def __init__(self, levels: int):
        self.levels, self.paths = levels, []
        self.open: list[list[tuple[str, int, int]]] = [[] for _ in range(levels + 1)]

    def append(self, leaf: str) -> None:
        """Add the next leaf and close every run that it completes."""
        self.paths.append([])
        self._add(0, leaf, len(self.paths) - 1, len(self.paths))

    def _add(self, level: int, node: str, first: int, stop: int) -> None:
        self.open[level].append((node, first, stop))
        if level < self.levels and len(self.open[level]) == FAN_OUT:
            self._close(level)

    def _close(self, level: int) -> None:
        run, self.open[level] = self.open[level], []
        nodes = [node for node, _, _ in run]
        for k, (_, first, stop) in enumerate(run):
            step = ("".join(nodes[:k]), "".join(nodes[k + 1:]))
            for path in self.paths[first:stop]:
                path.append(step)
        self._add(level + 1, sha256("".join(nodes).encode()).hexdigest(), run[0][1], run[-1][2])

    def finish(self) -> str:
        """Close the runs that are still open, lowest first; the root."""
        for level in range(self.levels):
            if self.open[level]:
                self._close(level)
        return self.open[self.levels][0][0]


def _grown(nodes: pa.Table, height: int) -> tuple[pa.Table, Witnesses, str]:
    """Append one block's nodes in order: the ordered nodes, their tree and its root."""
    nodes = nodes.sort_by("position")
    tree = Witnesses(min(height, tree_levels(nodes["total"][0].as_py())))
    for node in nodes["node"].to_pylist():
        tree.append(node)
    return nodes, tree, tree.finish()


def _block_root(nodes: pa.Table, height: int) -> pa.Table:
    nodes, _, root = _grown(nodes, height)
    return pa.table({"tree": nodes["tree"][:1], "block": nodes["block"][:1], "total": nodes["total"][:1], "node": [root]})


def _with_witnesses(nodes: pa.Table, above: pa.Table, height: int) -> pa.Table:
    nodes, tree, _ = _grown(nodes, height)
    upper = above["path"][0].as_py()
    paths = [[{"before": b, "after": a} for b, a in path] + upper for path in tree.paths]
    whole = {name: pa.array(above[name][:1].to_pylist() * nodes.num_rows, pa.string()) for name in ("subroot", "root")}
    nodes = nodes.drop_columns(["block"]).append_column("path", pa.array(paths, above["path"].type))
    for name, values in whole.items():
        nodes = nodes.append_column(name, values)
    return nodes


def _block(nodes: DataFrame, height: int) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("position") / FAN_OUT ** height).cast("long"))


def _climb(nodes: DataFrame, height: int) -> tuple[list[DataFrame], DataFrame]:
    """The nodes of each storey, where the next one's nodes are this one's block roots; and every tree's root."""
    storeys, roots = [nodes], None
    while True:
        above = materialize(_block(storeys[-1].select("tree", "position", "total", "node"), height).groupBy("tree", "block")
                            .applyInArrow(lambda block: _block_root(block, height), "tree long, block long, total long, node string"), "block-roots")
        done = above.filter(F.col("total") <= FAN_OUT ** height).select("tree", "node", F.lit(len(storeys)).alias("storeys"))
        roots = done if roots is None else roots.union(done)
        more = above.filter(F.col("total") > FAN_OUT ** height)
        if more.isEmpty():
            return storeys, roots
        storeys.append(more.select("tree", F.col("block").alias("position"),
                                   F.ceil(F.col("total") / FAN_OUT ** height).cast("long").alias("total"), "node"))


def _descend(storeys: list[DataFrame], tops: DataFrame, height: int) -> DataFrame:
    """The first storey's nodes with the path to the very top; ``tops`` holds what lies above each tree."""
    below = None
    for storey in range(len(storeys), 0, -1):
        nodes = storeys[storey - 1]
        above = tops.filter(F.col("storeys") == storey).select("tree", F.lit(0).cast("long").alias("block"), "path", "subroot", "root")
        if below is not None:
            above = above.union(below.select("tree", F.col("position").alias("block"), "path", "subroot", "root"))
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema)
        below = (_block(nodes, height).groupBy("tree", "block").cogroup(above.groupBy("tree", "block"))
                 .applyInArrow(lambda block, over: _with_witnesses(block, over, height), f"{schema}, path array<{STEP}>, subroot string, root string"))
    return below


def _numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Add ``position``, each row's place in its group from 0, and ``total``, the group's size.

    Every sorted partition numbers its own rows; only the counts per partition and group are added up.
    """
    row = F.monotonically_increasing_id()
    placed = materialize(rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
                         .withColumn("_row", row).withColumn("_part", F.shiftright("_row", 33)), "ordered")
    counts = materialize(placed.groupBy(F.col(group).alias("_group"), F.col("_part").alias("_at"))
                         .agg(F.min("_row").alias("_first"), F.count("*").alias("_rows")), "counts")
    parts = Window.partitionBy("_group")
    before = F.sum("_rows").over(parts.orderBy("_at").rowsBetween(Window.unboundedPreceding, -1))
    starts = counts.select("_group", "_at", (F.coalesce(before, F.lit(0)) - F.col("_first")).alias("_shift"),
                           F.sum("_rows").over(parts).alias("total"))
    return (placed.join(starts, (F.col("_part") == F.col("_at")) & F.col(group).eqNullSafe(F.col("_group")))
            .select(*rows.columns, (F.col("_row") + F.col("_shift")).alias("position"), "total"))


def merkle_manifest(leaves: DataFrame, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Every leaf with its ``path`` up to the ``root`` of all, and the ``subroot`` of its group.

    ``leaves`` has the columns ``group`` (nulls are a group, ordered first), ``key`` and ``leaf``, a digest; further
    columns stay but mustn't be called tree, position, total, node, block, path, subroot or root. A group's
    leaves stand in the order of ``key``; equal keys in that of the leaf. Repeated rows are leaves
    of their own. No leaves give no rows. A task appends blocks of FAN_OUT ** ``block_levels`` nodes.
    """
    numbered = _numbered(leaves, "group", ["key", "leaf"])
    groups = _numbered(numbered.filter("position = 0").select(F.lit(0).alias("all"), "group"), "all", ["group"])
    groups = materialize(groups.select(F.col("position").alias("tree"), F.col("total").alias("trees"), F.col("group").alias("_name")), "groups")
    nodes = materialize(numbered.join(groups, F.col("group").eqNullSafe(F.col("_name")))
                        .select(*leaves.columns, "tree", "position", "total", F.col("leaf").alias("node")), "leaves")
    storeys, subroots = _climb(nodes, block_levels)
    subroots = subroots.withColumnRenamed("node", "subroot").join(groups, "tree")
    tops, roots = _climb(subroots.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("position"),
                                         F.col("trees").alias("total"), F.col("subroot").alias("node"), "storeys"), block_levels)
    end = roots.select("tree", "storeys", F.array().cast(f"array<{STEP}>").alias("path"), F.lit(None).cast("string").alias("subroot"),
                       F.col("node").alias("root"))
    above = materialize(_descend(tops, end, block_levels).select(F.col("position").alias("tree"), "storeys", "path", F.col("node").alias("subroot"), "root"),
                        "group-paths")
    return _descend(storeys, above, block_levels).select(*leaves.columns, "path", "subroot", "root")


def siblings(path: Column | str) -> Column:
    """All siblings on a path, from the leaf up and left to right, as one text."""
    return F.array_join(F.transform(path, lambda s: F.concat(s["before"], s["after"])), "")


def folded(leaf: Column | str, path: Column | str) -> Column:
    """The root that a leaf and the siblings on its path lead to."""
    return F.aggregate(path, F.col(leaf) if isinstance(leaf, str) else leaf,
                       lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))
