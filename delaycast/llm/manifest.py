"""A Merkle tree over a dataset: one root for all rows, and for each row the proof that it belongs.

Each group's rows are hashed in order, and every three neighbouring hashes into one on
the next level, until one is left: the group's root.  The groups' roots make up the
dataset's root in the same way.

A run of 243 rows is a block.  It keeps each of its five levels as one text of
hashes, 64 characters each.  So a node's parent is the hash of a substring, and its
siblings are the substrings beside it.  The tops of the blocks are the rows of the next
tree up.  No task holds more than a block, whatever a group's size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from delaycast.llm.shared import free_prefix, write_once

#: Nodes hashed into one, levels of a block, and characters of a hash.
BRANCHES, LEVELS, WIDTH = 3, 5, 64
BLOCK, RUN = BRANCHES**LEVELS, BRANCHES * WIDTH


def row_hash(fields: list[str | Column]) -> Column:
    """SHA-256 of the fields, each as its size in bytes, a colon and its text, or ``-`` for null."""
    texts = [(F.col(x) if isinstance(x, str) else x).cast("string") for x in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(x), F.lit(":"), x), F.lit("-")) for x in texts)), 256)


def fold(leaf: str | Column, proof: str | Column) -> Column:
    """The root that follows from a row's hash and its proof."""
    return F.aggregate(proof, leaf, lambda node, beside: F.sha2(F.concat(beside["left"], node, beside["right"]), 256))


def number_rows(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """The rows with ``place``, their number in the group from 0, and ``total``, the group's rows.

    Rows are sorted over all tasks by group and order, so a large group is spread over many.
    """
    laid = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    laid = write_once(laid.select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at")), "sorted")
    runs = laid.groupBy(F.col(group).alias("of"), F.col("part").alias("in_part")).agg(F.min("at").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy("of")
    before = whole.orderBy("in_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select("of", "in_part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(whole).alias("total"))
    found = laid.join(runs, (F.col("part") == F.col("in_part")) & F.col(group).eqNullSafe(F.col("of")))
    return found.select(*rows.columns, (F.col("at") + F.col("shift")).alias("place"), "total")


def _levels(nodes: Column, total: Column) -> Column:
    """The levels of a block, from its nodes up to its top."""

    def parents(level: Column) -> Column:
        runs = F.sequence(F.lit(0), F.floor((F.length(level) - 1) / RUN).cast("int"))
        return F.array_join(F.transform(runs, lambda i: F.sha2(F.substring(level, i * RUN + 1, F.lit(RUN)), 256)), "").cast("binary")

    def climb(levels: Column, _: Column) -> Column:
        last = F.element_at(levels, -1)
        done = (total <= BLOCK) & (F.length(last) == WIDTH)
        return F.when(done, levels).otherwise(F.concat(levels, F.array(parents(last))))

    lowest = F.array_join(F.transform(nodes, lambda x: x["node"]), "").cast("binary")
    return F.aggregate(F.sequence(F.lit(1), F.lit(LEVELS)), F.array(lowest), climb)


def _beside(levels: Column, i: Column) -> Column:
    """What stands left and right of node ``i`` and of those above it, in their runs."""

    def cut(level: Column, height: Column) -> Column:
        node = F.floor(i / F.pow(F.lit(BRANCHES), height)).cast("int")
        run = F.floor(node / BRANCHES).cast("int") * RUN
        left = F.substring(level, run + 1, node * WIDTH - run)
        right = F.substring(level, (node + 1) * WIDTH + 1, run + RUN - (node + 1) * WIDTH)
        return F.struct(left.cast("string").alias("left"), right.cast("string").alias("right"))

    return F.transform(F.slice(levels, F.lit(1), F.size(levels) - 1), cut)


def grow_trees(nodes: DataFrame, group: str) -> DataFrame:
    """Each group's tree: the nodes with ``root`` and ``proof``.

    ``nodes`` has ``node``, ``place``, ``total`` and any columns to keep.
    """
    kept = [x for x in nodes.columns if x not in (group, "place", "total")]
    blocks = nodes.groupBy(group, F.floor(F.col("place") / BLOCK).alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("place", *kept))).alias("nodes"), F.first("total").alias("total")
    )
    blocks = blocks.withColumn("levels", _levels(F.col("nodes"), F.col("total")))
    blocks = write_once(blocks.withColumn("top", F.element_at("levels", -1).cast("string")), "blocks")
    upper = blocks.filter(F.col("total") > BLOCK).select(
        group, F.col("top").alias("node"), F.col("block").alias("place"), F.ceil(F.col("total") / BLOCK).alias("total")
    )
    if upper.isEmpty():
        above = blocks.withColumn("root", F.col("top")).withColumn("above", F.array().cast("array<struct<left string, right string>>"))
    else:
        over = grow_trees(upper, group).select(F.col(group).alias("of"), F.col("place").alias("over"), "root", F.col("proof").alias("above"))
        above = blocks.join(over, (F.col("block") == F.col("over")) & F.col(group).eqNullSafe(F.col("of")), "left")
        above = above.withColumn("root", F.coalesce("root", "top")).withColumn("above", F.coalesce("above", F.array()))
    rows = F.transform("nodes", lambda x, i: F.struct(
        x["place"].alias("place"), *(x[c].alias(c) for c in kept), F.concat(_beside(F.col("levels"), i), F.col("above")).alias("proof")
    ))
    return above.select(group, "root", F.inline(rows))


def build_manifest(
    rows: DataFrame, fields: list[str], group: str = "source", order: str = "doc_id", keep: list[str] | None = None
) -> DataFrame:
    """Hash the rows into one tree: ``order`` and the ``keep`` columns with ``leaf``, ``subroot``, ``root`` and ``proof``.

    ``fields`` are what a row's hash covers.  ``proof`` lists, from the leaf to the root, what
    stands left and right of the node; :func:`fold` leads from the leaf to the root with it.
    Rows without a group form a group of their own, which comes first.  Rows of equal
    order follow their hashes, so the root doesn't depend on how the rows are stored; an
    empty table gives no rows.
    """
    mark = free_prefix(rows)
    held = F.struct(F.col(order).alias("order"), *(F.col(x).alias(f"{mark}{i}") for i, x in enumerate(keep or [])))
    leaves = rows.select(F.col(group).cast("string").alias("tree"), F.col(order).alias("order"), row_hash(fields).alias("node"), held.alias("held"))
    leaves = write_once(leaves, "leaves")
    trees = grow_trees(number_rows(leaves, "tree", ["order", "node"]).drop("order"), "tree")
    trees = trees.withColumnRenamed("root", "subroot")
    tops = write_once(trees.filter("place = 0").select(F.col("tree").alias("name"), F.col("subroot").alias("node"), F.lit(0).alias("tree")), "subroots")
    whole = grow_trees(number_rows(tops, "tree", ["name"]), "tree").select("name", "root", F.col("proof").alias("above"))
    found = trees.join(whole, F.col("tree").eqNullSafe(F.col("name")))
    names = [F.col(f"held.{mark}{i}").alias(x) for i, x in enumerate(keep or [])]
    return found.select(F.col("held.order").alias(order), *names, F.col("node").alias("leaf"), "subroot", "root", F.concat("proof", "above").alias("proof"))
