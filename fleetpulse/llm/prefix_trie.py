"""The tree of common beginnings of a set of conversations, with totals of every subtree.

A node stands for a distinct sequence of first turns, its members are the conversations
that start with it.  A node is named by two 64-bit hashes, each the exclusive or of the
hashes of its turns and their places; so a conversation's turns name all its nodes and
their parents at once, and the root, the empty beginning, is (0, 0).

Subtree totals come from a centroid decomposition of the parent edges.  How many turns
of conversations lie below a node follows from the conversations alone, so the deepest
node with more than half of its component below it is found without adding up the tree.
That centroid's total goes to every node from there to the component's top, a path that
the centroid's first conversation spells out.  Then the centroid leaves, and the subtrees
below it and the rest above it are components of at most half the size.  Components of few
turns are added up as a whole, many to a task, so a long chain or a beginning that very
many conversations share costs a number of rounds that grows with the logarithm of its size.

Turns are ordered by number, null first, then by content.  Null roles and texts are empty.
Rows that repeat are turns of their own.  An empty table has no nodes.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.session import ensure_checkpoint_dir

SMALL = 4096


def passes(turns: DataFrame, conversations: DataFrame, conv: str, turn: str, role: str, text: str) -> DataFrame:
    """(conv, depth, node, parent, bytes, below): each conversation's nodes, from the root on;
    ``below`` counts its turns from there to its end, this one included."""
    words = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role, text)]
    rows = turns.select(F.col(conv).alias("conv"), F.col(turn).alias("turn"), F.octet_length(words[1]).cast("long").alias("bytes"),
                        F.xxhash64(*words).alias("a"), F.xxhash64(F.lit(1), *words).alias("b")).where("conv is not null")
    order = Window.partitionBy("conv").orderBy(F.col("turn").asc_nulls_first(), "a", "b")
    so_far, back = order.rowsBetween(Window.unboundedPreceding, 0), Window.partitionBy("conv").orderBy(F.desc("depth"))
    placed = rows.withColumn("depth", F.row_number().over(order).cast("long")).withColumns(
        {c: F.xxhash64(F.col(c), "depth") for c in "ab"})
    named = placed.withColumns({"x": F.bit_xor("a").over(so_far), "y": F.bit_xor("b").over(so_far)}).select(
        "conv", "depth", F.struct(F.col("x").alias("a"), F.col("y").alias("b")).alias("node"),
        F.struct(F.col("x").bitwiseXOR(F.col("a")).alias("a"), F.col("y").bitwiseXOR(F.col("b")).alias("b")).alias("parent"), "bytes")
    root = F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))
    starts = conversations.select(F.col(conv).alias("conv")).where("conv is not null").distinct().select(
        "conv", F.lit(0).cast("long").alias("depth"), root.alias("node"), F.lit(None).cast("struct<a:bigint,b:bigint>").alias("parent"),
        F.lit(0).cast("long").alias("bytes"))
    return named.unionByName(starts).withColumn("below", F.row_number().over(back).cast("long"))


def _whole_components(rows: DataFrame) -> DataFrame:
    """Subtree totals of components that a task can hold, added up from the deepest node to the top."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        component, sums = None, {}
        for batch in batches:
            columns = [batch.column(i).to_pylist() for i in range(8)]
            leaves, saved = columns[6], columns[7]
            for i, (top, a, b, up_a, up_b) in enumerate(zip(*columns[:5])):
                if top != component:
                    component, sums = top, {}
                more = sums.pop((a, b), (0, 0))
                leaves[i] += more[0]
                saved[i] += more[1]
                above = sums.get((up_a, up_b), (0, 0))
                sums[up_a, up_b] = above[0] + leaves[i], above[1] + saved[i]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (columns[1], columns[2], leaves, saved)], ["a", "b", "leaves", "saved"])

    top = F.xxhash64("top", F.lit(0))
    flat = rows.select(top.alias("top"), "node.a", "node.b", F.col("parent.a").alias("up_a"), F.col("parent.b").alias("up_b"), "depth", "leaves", "saved")
    return (flat.repartition("top").sortWithinPartitions("top", F.desc("depth")).mapInArrow(add_up, "a long, b long, leaves long, saved long")
            .select(F.struct("a", "b").alias("node"), "leaves", "saved"))


def subtree_totals(nodes: DataFrame, paths: DataFrame, small: int = SMALL) -> DataFrame:
    """(node, leaves, saved), several rows a node, to be added up: the sums of ``leaves`` and
    ``saved`` over each node's subtree.

    ``nodes``: node, parent, conv (one conversation that passes it), depth, weight, leaves, saved;
    the weight of a node is at least that of all its children together, and more.
    ``paths``: conv, depth, node of at least those conversations."""
    root = F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))
    state, out = nodes.withColumn("top", root).checkpoint(), []
    while True:
        sizes = state.groupBy("top").agg(F.max("weight").alias("total"), F.min("depth").alias("from"))
        large = state.join(sizes.where(F.col("total") > small), "top").checkpoint()
        out.append(_whole_components(state.join(large.select("top").distinct(), "top", "left_anti")))
        if large.isEmpty():
            break
        chosen = (large.where("2 * weight > total").groupBy("top")
                  .agg(F.max(F.struct("depth", "node", "conv", "weight", "from")).alias("c"))
                  .select("top", F.col("c.depth").alias("at"), F.col("c.node").alias("centroid"), F.col("c.conv").alias("by"),
                          F.col("c.weight").alias("gone"), F.col("c.from").alias("from")).checkpoint())
        # Which nodes are below the centroid, and under which of its children: their conversation passes both.
        asked = large.join(chosen.select("top", "at", "centroid"), "top").where("depth > at").select("conv", "top", "at", "centroid").distinct()
        under = (asked.join(paths.select("conv", F.col("depth").alias("d"), F.col("node").alias("n")), "conv").where("d in (at, at + 1)")
                 .groupBy("conv", "top").agg(F.bool_or((F.col("d") == F.col("at")) & (F.col("n") == F.col("centroid"))).alias("inside"),
                                             F.max_by("n", "d").alias("child")).where("inside").drop("inside"))
        placed = (large.join(chosen.select("top", "at", "centroid"), "top").join(under, ["conv", "top"], "left")
                  .withColumn("inside", (F.col("node") == F.col("centroid")) | (F.col("depth") > F.col("at")) & F.col("child").isNotNull())
                  .select(*nodes.columns, "top", "inside", F.when(F.col("depth") > F.col("at"), F.col("child")).alias("child"),
                          (F.col("node") == F.col("centroid")).alias("done")).checkpoint())
        totals = placed.where("inside").groupBy("top").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
        above = (chosen.join(totals, "top").join(paths.withColumnRenamed("conv", "by"), "by").where("depth between from and at")
                 .select("node", "leaves", "saved", "gone").checkpoint())
        out.append(above.select("node", "leaves", "saved"))
        lighter = above.groupBy("node").agg(F.sum("gone").alias("gone"))
        state = (placed.where("not done").join(lighter, "node", "left")
                 .select(*(c for c in nodes.columns if c != "weight"), (F.col("weight") - F.coalesce("gone", F.lit(0))).alias("weight"),
                         F.when(F.col("inside"), F.col("child")).otherwise(F.col("top")).alias("top")).checkpoint())
    found = out[0]
    for part in out[1:]:
        found = found.unionByName(part)
    return found


def build(turns: DataFrame, conversations: DataFrame | None = None, conv: str = "conv_id", turn: str = "turn",
          role: str = "role", text: str = "text", small: int = SMALL) -> tuple[DataFrame, DataFrame]:
    """The tree's nodes and, as (node, conv), the conversations that end at each.

    A node has its depth, its smallest member ``conv`` and its parent's, how many members
    and children it has, how many childless nodes are in its subtree, and ``saved``, the
    bytes that its subtree holds once but its members repeat.  ``conversations`` may name
    further conversations, without turns."""
    ensure_checkpoint_dir(turns.sparkSession)
    all_ids = turns.select(conv) if conversations is None else turns.select(conv).union(conversations.select(conv))
    rows = passes(turns, all_ids, conv, turn, role, text).checkpoint()
    nodes = (rows.groupBy("node").agg(F.any_value("parent").alias("parent"), F.min("conv").alias("conv"), F.any_value("depth").alias("depth"),
                                      F.count(F.lit(1)).alias("n_convs"), F.any_value("bytes").alias("bytes"), F.sum("below").alias("weight"))
             .checkpoint())
    # Members that all end here have one turn each from here on.
    own = nodes.select("node", "parent", "conv", "depth", "weight", (F.col("weight") == F.col("n_convs")).cast("long").alias("leaves"),
                       ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved"))
    zero = F.lit(0).cast("long")
    sums = (subtree_totals(own, rows.select("conv", "depth", "node"), small).withColumn("children", zero)
            .union(nodes.where("depth > 0").groupBy("parent").count().select("parent", zero, zero, "count"))
            .groupBy("node").agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved"), F.sum("children").alias("n_children")))
    above = nodes.select(F.col("node").alias("parent"), F.col("conv").alias("parent_conv"))
    tree = nodes.join(sums, "node").join(above, "parent", "left").select(
        "node", "conv", "depth", "parent_conv", "n_convs", "n_children", "n_leaves", "saved")
    return tree, rows.where("below = 1").select("node", "conv")
