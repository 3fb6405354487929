"""Merkle manifest of a dataset: a hash for every document, and a proof that it belongs to the whole.

Documents are leaves. Those of a source make a tree, and the roots of the
sources make one more tree on top. Every node is the hash of up to FANOUT nodes
below it, side by side. With its siblings on the way up, a document can be
checked against the root alone.

The leaves of a source are dealt to partitions of BLOCK consecutive leaves, each
a whole subtree. Partitions then swap the roots of their subtrees, round by
round, as in a butterfly: in each round a partition gets one node from each of
up to FANOUT - 1 others, and hashes them itself. Partitions below the same node
repeat that work, but each ends with all upper siblings of its leaves, and
nothing has to be sent down from the root.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelflow.llm.work_tables import saved

#: Nodes below a node, and levels of a partition's own subtree, which has BLOCK leaves.
FANOUT, OWN_LEVELS = 16, 3
BLOCK = FANOUT ** OWN_LEVELS

_STEPS = "array<struct<before: string, after: string>>"


def leaf_hash(columns: list[Column]) -> Column:
    """Hash of values in a row: each ``-`` if it is NULL, else its length in bytes, a colon and the value."""
    parts = [F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), c), F.lit("-"))
             for c in (column.cast("string") for column in columns)]
    return F.sha2(F.concat(*parts), 256)


def _levels(n: Column) -> Column:
    """Levels above n leaves until one node remains."""
    powers = F.array(*[F.lit(FANOUT ** k) for k in range(16)])
    return F.size(F.filter(powers, lambda p: p < n))


def _with_places(leaves: DataFrame, order: list[str]) -> DataFrame:
    """Add ``place``, which counts the leaves of each tree from 0 in the given order, and their number ``n``.

    ``leaves`` has the column ``tree``, for which NULL comes first. The rows are
    sorted over all partitions, so a large tree is spread over many of them.
    """
    ordered = leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    # The number holds the partition in its upper bits and the place within it below.
    ordered = saved(ordered.withColumn("row", F.monotonically_increasing_id()).withColumn("part", F.shiftright("row", 33)))
    parts = ordered.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("size"))
    tree = Window.partitionBy("tree")
    parts = parts.select(F.col("tree").alias("its_tree"), F.col("part").alias("its_part"), "first", F.sum("size").over(tree).alias("n"),
                         (F.sum("size").over(tree.orderBy("part")) - F.col("size")).alias("earlier"))
    same = F.col("tree").eqNullSafe(F.col("its_tree")) & (F.col("part") == F.col("its_part"))
    return (ordered.join(parts, same).withColumn("place", F.col("row") - F.col("first") + F.col("earlier"))
            .select(*leaves.columns, "place", "n"))


def _hash_run(nodes: list[str]) -> str:
    return sha256("".join(nodes).encode()).hexdigest()


def _climb(nodes: list[str], levels: int) -> list[list[str]]:
    """The nodes of each level above some consecutive leaves, the leaves first."""
    out = [nodes]
    for _ in range(levels):
        out.append([_hash_run(out[-1][k:k + FANOUT]) for k in range(0, len(out[-1]), FANOUT)])
    return out


def _block_root(rows: pa.Table) -> pa.Table:
    """The root of the subtree over the leaves of one partition."""
    root = _climb(rows.sort_by("place").column("leaf").to_pylist(), rows.column("own_levels")[0].as_py())[-1][0]
    return pa.table([*(rows.column(name).slice(0, 1) for name in ("tree", "block", "n")), pa.array([root])], names=["tree", "block", "n", "node"])


def _own_steps(rows: pa.Table) -> pa.Table:
    """Add the siblings of each leaf within the subtree of its partition."""
    rows = rows.sort_by("place")
    levels = _climb(rows.column("leaf").to_pylist(), rows.column("own_levels")[0].as_py())[:-1]
    before, after = [], []
    for leaf in range(rows.num_rows):
        for nodes in levels:
            run = leaf - leaf % FANOUT
            before.append("".join(nodes[run:leaf]))
            after.append("".join(nodes[leaf + 1:run + FANOUT]))
            leaf //= FANOUT
    steps = pa.StructArray.from_arrays([pa.array(before, pa.string()), pa.array(after, pa.string())], ["before", "after"])
    ends = pa.array([k * len(levels) for k in range(rows.num_rows + 1)], pa.int32())
    return rows.append_column("steps", pa.ListArray.from_arrays(ends, steps))


def _swap(blocks: DataFrame, level: int) -> DataFrame:
    """One round: every partition gets the nodes beside its own, and climbs to the node above them.

    Partitions below the same node take turns in sending it: each sends it to
    those partitions of the other nodes whose turn it is. The last node of a
    tree may have fewer partitions below it than others have; they then send it
    to several each.
    """
    below = FANOUT ** level
    size = lambda node: F.least(F.lit(below), F.col("n_blocks") - node * below)
    own, turn = F.floor(F.col("block") / below), F.col("block") % below
    group = F.floor(own / FANOUT) * FANOUT
    last = F.floor((F.col("n_blocks") - 1) / below)
    others = F.sequence(group, F.least(group + FANOUT - 1, last))
    sent = (blocks.where(F.col("n_blocks") > below).select("*", own.alias("own"), turn.alias("turn"), F.explode(others).alias("other"))
            .withColumn("mine", size(F.col("own"))).withColumn("theirs", size(F.col("other"))).where("turn < theirs")
            .select("tree", "own", "node", "n_blocks", "n", F.when(F.col("other") == F.col("own"), F.col("path")).alias("path"),
                    F.explode(F.when(F.col("other") == F.col("own"), F.array("block"))
                              .otherwise(F.transform(F.sequence("turn", F.col("theirs") - 1, "mine"), lambda t: F.col("other") * below + t))).alias("block")))
    nodes = F.array_sort(F.collect_list(F.struct("own", "node")))
    got = sent.groupBy("tree", "block", "n_blocks", "n").agg(nodes.alias("nodes"), F.max("path").alias("path"))
    mine = F.floor(F.col("block") / below)
    joined = lambda side: F.array_join(F.transform(F.filter("nodes", side), lambda x: x["node"]), "")
    step = F.struct(joined(lambda x: x["own"] < mine).alias("before"), joined(lambda x: x["own"] > mine).alias("after"))
    return got.select("tree", "block", "n_blocks", "n", F.sha2(joined(lambda x: F.lit(True)), 256).alias("node"),
                      F.concat("path", F.array(step)).alias("path")).unionByName(blocks.where(F.col("n_blocks") <= below))


def _in_blocks(leaves: DataFrame) -> DataFrame:
    return leaves.withColumn("block", F.floor(F.col("place") / BLOCK)).withColumn("own_levels", F.least(_levels(F.col("n")), F.lit(OWN_LEVELS)))


def _block_paths(blocks: DataFrame) -> DataFrame:
    """For each partition of leaves (tree, block): the root of its tree as ``node``, and the siblings above it as ``path``."""
    kind = blocks.schema["tree"].dataType.simpleString()
    roots = blocks.select("tree", "block", "n", "place", "leaf", "own_levels").groupBy("tree", "block").applyInArrow(
        _block_root, f"tree {kind}, block long, n long, node string")
    state = saved(roots.select("*", F.ceil(F.col("n") / BLOCK).alias("n_blocks"), F.array().cast(_STEPS).alias("path")))
    most, level = state.agg(F.max("n_blocks")).first()[0] or 0, 0
    while most > FANOUT ** level:
        state, level = saved(_swap(state, level)), level + 1
    return state.select(F.col("tree").alias("its_tree"), F.col("block").alias("its_block"), "node", "path")


def _with_steps(blocks: DataFrame, paths: DataFrame) -> DataFrame:
    """Add the siblings of each leaf on the way up to ``node``, the root of its tree."""
    schema = T.StructType([*blocks.schema.fields, T.StructField("steps", T._parse_datatype_string(_STEPS))])
    same = F.col("tree").eqNullSafe(F.col("its_tree")) & (F.col("block") == F.col("its_block"))
    return (blocks.groupBy("tree", "block").applyInArrow(_own_steps, schema).join(paths, same)
            .withColumn("steps", F.concat("steps", "path")))


def prove(leaves: DataFrame, order: list[str]) -> DataFrame:
    """Add subroot, root and steps, the siblings of each leaf from its level up to the root.

    ``leaves`` has ``tree`` (the source), ``leaf`` (a hash in hexadecimal) and
    the columns to order the leaves of a tree by; all columns are kept. NULL is
    the first source, and comes first in the order too. Equal rows are leaves
    of their own. Without leaves there is no root and no row.
    """
    columns = leaves.columns
    blocks = _in_blocks(_with_places(leaves, [*order, "leaf"]))
    paths = saved(_block_paths(blocks))
    tops = paths.where("its_block = 0").select(F.lit(0).alias("tree"), F.col("its_tree").alias("source"), F.col("node").alias("leaf"))
    tops = _in_blocks(_with_places(tops, ["source"]))
    tops = _with_steps(tops, _block_paths(tops)).select("source", F.col("node").alias("root"), F.col("steps").alias("last_steps"))
    paths = (paths.join(tops, F.col("its_tree").eqNullSafe(F.col("source")))
             .select("its_tree", "its_block", "node", "root", F.concat("path", "last_steps").alias("path")))
    return _with_steps(blocks, paths).select(*columns, F.col("node").alias("subroot"), "root", "steps")


def folded(leaf: Column, steps: Column) -> Column:
    """The root that a leaf and its siblings lead to. It is the dataset's root only if the leaf is unchanged."""
    return F.aggregate(steps, leaf, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))


def proof_hash(steps: Column) -> Column:
    """One hash for all siblings, from the leaf's level up and from left to right."""
    return F.sha2(F.array_join(F.transform(steps, lambda s: F.concat(s["before"], s["after"])), ""), 256)
