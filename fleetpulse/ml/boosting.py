"""Gradient-boosted trees for large training sets: one Spark job for each level of a tree.

The method is that of MLlib's ``GBTClassifier``: least-squares trees on the residuals of the log
loss, up to 32 bins an input with edges from a draw of the rows, and a new draw of rows for each
tree and of inputs for each node.  The result is a ``GBTClassificationModel``, saved and scored
like any other.

Values become bin numbers once, and rows are kept as blocks of these.  For a level of a tree,
each task adds up its rows' residuals by node and bin.  Only these sums, whose size does not
depend on the number of rows, reach the driver, which picks the splits.  Of two sibling nodes the
smaller is added up; the other is what remains of their parent.

Residuals are added up as whole numbers of 1/65536, and rows are drawn by their key.  So neither
the partitions nor the order of the rows change the model.
"""

from __future__ import annotations

import json
import math
import pickle
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.session import new_workspace

BINS = 32
EDGE_ROWS = 20_000
BLOCK_ROWS = 1 << 16
PARTITION_ROWS = 2_000_000
TREES_A_LINEAGE = 25
# One double holds the sum over a block's rows exactly: their number in steps of ONE, and below
# that their residuals (-4 to 4), moved up to be positive, in steps of 1/STEPS.
STEPS, ONE = 1 << 16, 1 << 36
NODE = ("treeID int, nodeData struct<id int, prediction double, impurity double, impurityStats array<double>, rawCount long, "
        "gain double, leftChild int, rightChild int, "
        "split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>>")


@dataclass
class Cuts:
    """The possible splits.  Inputs that are mostly 0 are ``rare``: a row lists the cuts that
    it exceeds (numbered from 1).  Of all other inputs it lists the bin."""

    dense: list[tuple[int, np.ndarray]]
    rare: list[tuple[int, float]]

    def encode(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        by_slot = np.ascontiguousarray(x.T)
        bins = np.empty((len(self.dense), len(x)), np.uint8)
        for i, (slot, edges) in enumerate(self.dense):
            bins[i] = np.searchsorted(edges, by_slot[slot])
        found = [np.flatnonzero(by_slot[slot] > edge) for slot, edge in self.rare]
        used = np.zeros(len(x), np.int64)
        for rows in found:
            used[rows] += 1
        exceeded = np.zeros((used.max(initial=0), len(x)), np.min_scalar_type(len(self.rare)))
        for number, rows in enumerate(found, 1):
            used[rows] -= 1
            exceeded[used[rows], rows] = number
        return bins, exceeded

    def split(self, place: int) -> tuple[int, float, int, int]:
        """(slot, threshold, row of bins or -1, bin or number of the cut) of the split at a place of ``gains``."""
        i, at = divmod(place, BINS - 1)
        if i < len(self.dense):
            return self.dense[i][0], float(self.dense[i][1][at]), i, at
        number = place - len(self.dense) * (BINS - 1)
        return *self.rare[number], -1, number + 1


@dataclass
class Tree:
    """Nodes are numbered from 1, the children of n are 2n and 2n + 1."""

    weight: float
    splits: dict[int, tuple[int, float, int, int]] = field(default_factory=dict)
    sums: dict[int, tuple[int, float]] = field(default_factory=dict)  # rows, sum of residuals
    gains: dict[int, float] = field(default_factory=dict)

    def mean(self, node: int) -> float:
        n, total = self.sums[node]
        return total / n if n else 0.0

    def leaves(self, bins: np.ndarray, exceeded: np.ndarray, rows: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """The given rows of a block by the node where they end."""
        todo = [(1, rows)]
        while todo:
            node, rows = todo.pop()
            if node not in self.splits:
                yield node, rows
                continue
            _, _, i, at = self.splits[node]
            right = bins[i].take(rows) > at if i >= 0 else (exceeded.take(rows, axis=1) == at).any(axis=0)
            todo += [(2 * node, rows[~right]), (2 * node + 1, rows[right])]


def _edges(values: np.ndarray, low: float, high: float) -> np.ndarray:
    """Up to 31 thresholds that part the values evenly; ``low`` and ``high`` are those of all rows."""
    found, counts = np.unique(values, return_counts=True)
    if len(found) < 2:
        return np.array([(low + high) / 2] if low < high else [])
    last = np.arange(len(found) - 1)
    if len(found) > BINS:
        wanted = np.arange(1, BINS) * (len(values) / BINS)
        last = np.unique(np.searchsorted(np.cumsum(counts), wanted).clip(max=len(found) - 2))
    return (found[last] + found[last + 1]) / 2


def find_cuts(rows: DataFrame, n: int) -> Cuts:
    stats = rows.select(Summarizer.metrics("min", "max", "numNonZeros").summary(F.col("features")).alias("s")).first()["s"]
    low, high, filled = (np.array(stats[k].toArray()) for k in ("min", "max", "numNonZeros"))
    drawn = rows.where(F.pmod(F.xxhash64("row_key"), F.lit(max(n // EDGE_ROWS, 1))) == 0)
    values = drawn.select(vector_to_array("features").alias("x")).toArrow()["x"].combine_chunks().flatten().to_numpy()
    values = values.reshape(-1, len(low))
    dense, rare = [], []
    for slot in range(len(low)):
        edges = _edges(values[:, slot], low[slot], high[slot])
        if low[slot] >= 0 and filled[slot] < n / 2 and len(edges) < 4:
            rare += [(slot, float(e)) for e in edges]
        elif len(edges):
            dense.append((slot, edges))
    return Cuts(dense, rare)


def _blocks(rows: DataFrame, cuts: Cuts):
    """RDD of (bins, exceeded cuts, keys, labels as -1 and 1)."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def block(parts):
            x, keys, labels = (np.concatenate(p) for p in zip(*parts))
            content = (*cuts.encode(x), keys.view(np.uint64), np.where(labels > 0, 1.0, -1.0))
            return pa.RecordBatch.from_arrays([pa.array([pickle.dumps(content, 5)], pa.binary())], ["block"])
        parts, size = [], 0
        for b in batches:
            for start in range(0, b.num_rows, BLOCK_ROWS):
                piece = b.slice(start, BLOCK_ROWS)
                if size + piece.num_rows > BLOCK_ROWS:
                    yield block(parts)
                    parts, size = [], 0
                x = piece["x"].flatten().to_numpy().reshape(piece.num_rows, -1)
                parts.append((x, piece["row_key"].to_numpy(), piece["label"].to_numpy()))
                size += piece.num_rows
        if size:
            yield block(parts)
    encoded = rows.select(vector_to_array("features").alias("x"), "row_key", "label").mapInArrow(encode, "block binary")
    return encoded.rdd.map(lambda r: pickle.loads(r["block"]))


def _drawn(keys: np.ndarray, salt: int, share: float) -> np.ndarray:
    """Which rows a tree learns from: a hash of key and tree below ``share``."""
    with np.errstate(over="ignore"):
        h = keys + np.uint64(salt * 0x9E3779B97F4A7C15 % (1 << 64))
        h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return (h ^ (h >> np.uint64(31))) >> np.uint64(11) < np.uint64(int(share * (1 << 53)))


def _advance(trees, number: int, seed: int, share: float):
    """Add trees to the margins and weigh the rows for tree ``number``; 0 is a row not drawn."""
    def step(block):
        bins, exceeded, keys, labels, *state = block
        margins = state[0].copy() if state else np.zeros(len(keys))
        for tree in trees.value:
            for node, rows in tree.leaves(bins, exceeded, np.arange(len(keys))):
                margins[rows] += tree.weight * tree.mean(node)
        # the first tree learns the labels themselves
        residuals = 4 * labels / (1 + np.exp(2 * labels * margins)) if number else labels
        drawn = _drawn(keys, seed * 1_000_003 + number, share)
        return bins, exceeded, keys, labels, margins, np.where(drawn, np.rint((residuals + 4) * STEPS) + ONE, 0.0)
    return step


def _sums(tree: Tree, nodes: list[int], rare: int):
    """Per task: rows and residuals of each of ``nodes``, in all, by bin and by exceeded cut."""
    def step(blocks):
        found = 0
        for bins, exceeded, _, _, _, weights in blocks:
            ends = dict(tree.leaves(bins, exceeded, np.flatnonzero(weights)))
            parts = [ends.get(n, np.empty(0, np.int64)) for n in nodes]
            rows, place = np.concatenate(parts), np.repeat(np.arange(len(nodes)), [len(p) for p in parts])
            w, at = weights[rows], np.empty(len(rows), np.int64)

            def add(numbers, size):
                np.add(place * size, numbers, out=at)
                return np.bincount(at, w, len(nodes) * size).reshape(len(nodes), size)
            by_cut = sum((add(e.take(rows), rare + 1) for e in exceeded), np.zeros((len(nodes), rare + 1)))
            by_cut[:, 0] = np.bincount(place, w, len(nodes))
            packed = np.hstack([by_cut, *(add(b.take(rows), BINS) for b in bins)]).astype(np.int64)
            counts = packed // ONE
            found = found + np.stack([counts, packed % ONE - 4 * STEPS * counts])
        if not isinstance(found, int):
            yield found
    return step


def _choose(tree: Tree, node: int, sums: np.ndarray, cuts: Cuts, allowed: np.ndarray) -> None:
    """Split a node where the squared error falls most, if it falls; its children's sums are kept."""
    rare = len(cuts.rare)
    n, total = sums[:, 0]
    by_bin = sums[:, rare + 1:].reshape(2, len(cuts.dense), BINS)
    right = np.hstack([(sums[:, :1, None] - by_bin.cumsum(axis=2)[:, :, :-1]).reshape(2, -1), sums[:, 1:rare + 1]])
    left = sums[:, :1] - right
    possible = allowed & (right[0] > 0) & (left[0] > 0)
    if not possible.any():
        return
    r, l = right[:, possible] / [[1], [STEPS]], left[:, possible] / [[1], [STEPS]]
    gains = (r[1] ** 2 / r[0] + l[1] ** 2 / l[0] - (total / STEPS) ** 2 / n) / n
    best = int(gains.argmax())
    if gains[best] > 1e-12:
        tree.gains[node] = float(gains[best])
        tree.splits[node] = cuts.split(int(np.flatnonzero(possible)[best]))
        for child, side in ((2 * node, l), (2 * node + 1, r)):
            tree.sums[child] = (int(side[0, best]), float(side[1, best]))


def _grow(state, cuts: Cuts, depth: int, weight: float, share: float, slots: int, rng: np.random.Generator) -> Tree:
    owner = np.array([s for s, _ in cuts.dense for _ in range(BINS - 1)] + [s for s, _ in cuts.rare], int)
    tree, known, counted = Tree(weight), {}, [1]
    for level in range(depth):
        sums = sum(state.mapPartitions(_sums(tree, counted, len(cuts.rare))).collect())
        here = {node: sums[:, i] for i, node in enumerate(counted)} if counted and not isinstance(sums, int) else {}
        here |= {node ^ 1: known[node // 2] - found for node, found in here.items() if node > 1}
        if level == 0 and here:
            tree.sums[1] = (int(here[1][0, 0]), float(here[1][1, 0] / STEPS))
        for node in sorted(here):
            drawn = np.zeros(slots, bool)
            drawn[rng.choice(slots, math.ceil(share * slots), replace=False)] = True
            if here[node][0, 0] > 1:
                _choose(tree, node, here[node], cuts, drawn[owner])
        known = here
        counted = [min(2 * n, 2 * n + 1, key=lambda c: tree.sums[c][0]) for n in sorted(here) if n in tree.splits]
        if not counted:
            break
    return tree


def _nodes(tree_number: int, tree: Tree) -> list[tuple]:
    """A tree's nodes as MLlib stores them, numbered from 0 from the root down, left before right."""
    found = []

    def add(node: int) -> int:
        number = len(found)
        found.append(None)
        split = (-1, [], -1)
        gain, left, right = -1.0, -1, -1
        if node in tree.splits:
            slot, threshold, _, _ = tree.splits[node]
            gain, split = tree.gains[node], (slot, [threshold], -1)
            left, right = add(2 * node), add(2 * node + 1)
        n, total = tree.sums.get(node, (0, 0.0))
        # squares are not added up, so impurities are unknown
        found[number] = (tree_number, (number, tree.mean(node), math.nan, [float(n), total, math.nan], n,
                                       gain, left, right, split))
        return number
    add(1)
    return found


def _to_mllib(spark: SparkSession, trees: list[Tree], slots: int) -> GBTClassificationModel:
    """The trees as an MLlib model, by way of its stored form."""
    def about(kind: str, name: str, **more) -> str:
        return json.dumps({"class": f"org.apache.spark.ml.{kind}", "timestamp": 0, "sparkVersion": spark.version, "uid": name,
                           "paramMap": {"impurity": "variance"}, "defaultParamMap": {}, **more})
    folder = new_workspace(spark, "boosted") + "/ensemble"
    nodes = [row for i, tree in enumerate(trees) for row in _nodes(i, tree)]
    spark.createDataFrame(nodes, NODE).coalesce(1).write.parquet(f"{folder}/data")
    each = [(i, about("regression.DecisionTreeRegressionModel", f"dtr_{i}"), tree.weight) for i, tree in enumerate(trees)]
    spark.createDataFrame(each, "_1 int, _2 string, _3 double").coalesce(1).write.parquet(f"{folder}/treesMetadata")
    model = about("classification.GBTClassificationModel", f"gbtc_{uuid.uuid4().hex[:12]}", numFeatures=slots, numTrees=len(trees))
    spark.createDataFrame([(model,)], "value string").coalesce(1).write.text(f"{folder}/metadata")
    return GBTClassificationModel.load(folder)


def fit(rows: DataFrame, n_estimators: int, max_depth: int, learning_rate: float, subsample: float,
        colsample: float, seed: int) -> GBTClassificationModel:
    """Fit on ``rows``: ``features`` (vector), ``label`` (0 or 1) and ``row_key`` (long, what rows are drawn by)."""
    spark = rows.sparkSession
    sc, n = spark.sparkContext, rows.count()
    slots, cuts = rows.first()["features"].size, find_cuts(rows, n)
    parts = max(min(rows.rdd.getNumPartitions(), sc.defaultParallelism), n // PARTITION_ROWS + 1)
    data = _blocks(rows.coalesce(parts), cuts).persist(StorageLevel.MEMORY_AND_DISK)
    trees: list[Tree] = []
    state = None
    for number in range(n_estimators):
        # Now and then margins are computed from the first tree on, which keeps lineages short.
        again = number % TREES_A_LINEAGE == 0
        news = sc.broadcast(trees if again else trees[-1:])
        before, state = state, (data if again else state).map(_advance(news, number, seed, subsample))
        state.persist(StorageLevel.MEMORY_AND_DISK)
        trees.append(_grow(state, cuts, max_depth, learning_rate if number else 1.0, colsample, slots,
                           np.random.default_rng([seed, number])))
        if before is not None:
            before.unpersist()
    state.unpersist()
    data.unpersist()
    return _to_mllib(spark, trees, slots)
