"""What the exact set-similarity joins share: rarity, fixed-size filters, components.

Both joins see a text (or a line) as the set of its word shingles and use the
prefix principle: in any fixed order of all shingles, two sets whose Jaccard
similarity reaches the threshold have one in common among their first few.
Ordering by rarity keeps passages that many texts share out of those prefixes.
"""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.text_hash import ShingleSets, text_groups

FILTER_BITS = 1 << 26
MAX_COMMON = 1 << 18
_COUNTED_TOGETHER = 1 << 23
Ends = Callable[[bytes, np.ndarray], np.ndarray]


def free_finished(spark: SparkSession) -> None:
    """Let Spark delete the shuffle and checkpoint files of results that are no longer in use.

    It does so when the driver's JVM collects what refers to them, which a busy cluster's
    driver may not do for hours while the files of every round pile up on the executors."""
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def whole_texts(data: bytes, ends: np.ndarray) -> np.ndarray:
    """Segments that are whole texts."""
    return ends


def signed(values: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(values).view(np.int64))


def common_shingles(texts: DataFrame, ends: Ends, size: int) -> np.ndarray:
    """The most frequent shingles of all sets and their ranks, for ``ShingleSets.prefixes``.

    Each task counts its shingles in groups of texts and reports those that three
    or more sets of a group hold; the sums of all tasks decide.  The result orders
    shingles and has no influence on which sets match."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, held = [], 0
        for batch in batches:
            for _, data, bounds in text_groups(batch.column(0).to_pylist()):
                sets = ShingleSets(data, ends(data, bounds), size)
                waiting.append((sets.keys, sets.sizes, sets.hashes))
                held += len(data)
                if held >= _COUNTED_TOGETHER:
                    yield often(waiting)
                    waiting, held = [], 0
        if waiting:
            yield often(waiting)

    def often(sets: list[tuple]) -> pa.RecordBatch:
        keys, sizes, hashes = (np.concatenate(x) for x in zip(*sets))
        distinct = np.zeros(len(keys), bool)
        distinct[np.unique(keys, return_index=True)[1]] = True  # equal sets count once
        found = np.sort(hashes[np.repeat(distinct, sizes)])
        edge = np.flatnonzero(np.diff(found, prepend=found[:1] + np.uint64(1), append=found[-1:] + np.uint64(1)))
        n = np.diff(edge)
        return pa.RecordBatch.from_arrays([signed(found[edge[:-1]][n >= 3]), pa.array(n[n >= 3])], ["h", "n"])

    top = (texts.mapInArrow(count, "h long, n long").groupBy("h").agg(F.sum("n").alias("n"))
           .orderBy(F.desc("n"), "h").limit(MAX_COMMON).toPandas())
    order = np.argsort(top["h"].to_numpy().view(np.uint64))
    table = np.stack([top["h"].to_numpy().view(np.uint64)[order], top["n"].to_numpy().astype(np.uint64)[order]])
    return table if table.shape[1] else np.zeros((2, 1), np.uint64)


def membership_filter(values: DataFrame, column: str) -> np.ndarray:
    """A fixed number of bits, set at the remainders of the column's values.

    Tasks use it to leave out most rows that cannot join; the join itself stays.
    Its size does not depend on the data: 8 MB pass through the driver at most."""
    at = F.pmod(F.col(column), F.lit(FILTER_BITS))
    words = (values.select(F.shiftright(at, 6).alias("w"), F.pmod(at, F.lit(64)).cast("int").alias("b"))
             .groupBy("w").agg(F.bit_or(F.expr("shiftleft(1L, b)")).alias("bits")).toPandas())
    out = np.zeros(FILTER_BITS // 64, np.uint64)
    out[words["w"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return out


def may_hold(bits: np.ndarray, values: np.ndarray) -> np.ndarray:
    """False where a value is surely not in the filter."""
    at = values & np.uint64(FILTER_BITS - 1)
    return (bits[(at >> np.uint64(6)).astype(np.int64)] >> (at & np.uint64(63))) & np.uint64(1) == 1


def tiles(tokens: DataFrame) -> DataFrame:
    """(token, pivot, other): the shingles that several sets have among their first, with two of
    these sets: the smallest, often the same in many tiles, and one that differs from tile to tile.

    Of shingles that the very same sets share, as those of a copied passage, one is kept.
    Rows may repeat: copies in several tasks give the same set more than once, and each
    set must count once for the combined value to tell which sets a tile holds."""
    node = F.col("node")
    # Dealt out by token once, the rows need no other shuffle to be told apart and grouped.
    return (tokens.select("token", "node").repartition("token").distinct().groupBy("token")
            .agg(F.min(node).alias("pivot"), F.max(node).alias("_last"), F.bit_xor(node).alias("_all"),
                 F.min(node.bitwiseXOR(F.col("token"))).alias("_any"), F.count(F.lit(1)).alias("_n"))
            .where("pivot < _last").groupBy("pivot", "_last", "_all", "_n").agg(F.min(F.struct("token", "_any")).alias("x"))
            .select("x.token", "pivot", F.col("x._any").bitwiseXOR(F.col("x.token")).alias("other")).checkpoint())


def similar(n_a: Column, n_b: Column, common: Column, percent: int) -> Column:
    """Whether sets of these sizes with so many common members reach the similarity."""
    return 100 * common >= percent * (n_a + n_b - common)


def first_seen(keys: np.ndarray, given: set[int]) -> np.ndarray:
    """Which sets are neither among those ``given`` before nor repeat an earlier key; all join ``given``."""
    return np.array([k not in given and not given.add(k) for k in keys.tolist()], bool)


def bitmaps(sets: ShingleSets, words: int, wanted: np.ndarray | None = None) -> np.ndarray:
    """One row of 64-bit words per (wanted) set: the parity of the shingles hashed to each bit."""
    width = 64 * words
    hashes, row, rows = sets.hashes, sets.owner, len(sets.sizes)
    if wanted is not None:
        held = wanted[row]
        hashes, row, rows = hashes[held], (np.cumsum(wanted) - 1)[row[held]], int(wanted.sum())
    bit = (hashes >> np.uint64(20)).astype(np.int64) % width
    odd = np.bincount(row * width + bit, minlength=rows * width) & 1
    return np.packbits(odd.astype(np.uint8).reshape(-1, width), axis=1, bitorder="little").view(np.uint64)


def overlap_bound(a: str, b: str, words: list[str]) -> Column:
    """At most so many shingles are in both sets, by the bits in which their bitmaps differ."""
    differing = sum((F.bit_count(F.col(f"{a}.{w}").bitwiseXOR(F.col(f"{b}.{w}"))) for w in words), F.lit(0))
    return F.least(F.col(f"{a}.n"), F.col(f"{b}.n"), F.floor((F.col(f"{a}.n") + F.col(f"{b}.n") - differing) / 2))


def ends_of(pairs: DataFrame) -> DataFrame:
    """(k): the keys of all sets in some (a, b) pair."""
    return pairs.select(F.col("a").alias("k")).union(pairs.select("b"))


def keep_held(rows: DataFrame, column: str, values: DataFrame) -> DataFrame:
    """``rows`` without most of those whose column is not among the values, a single column."""
    shared = rows.sparkSession.sparkContext.broadcast(membership_filter(values, values.columns[0]))

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column(column).to_numpy().view(np.uint64)
            yield batch.filter(pa.array(may_hold(shared.value, found)))

    return rows.mapInArrow(chosen, rows.schema)


def read_sets(texts: DataFrame, size: int, owners: DataFrame, wanted: DataFrame) -> DataFrame:
    """(k, s): key and sorted array of the sets of (text, h) rows, without most of those whose
    ``h`` is not among the owners or whose key is not wanted.

    All is done in one pass through Python, as each further one would hold a worker of its own."""
    share = texts.sparkSession.sparkContext.broadcast
    held, named = (share(membership_filter(x, x.columns[0])) for x in (owners, wanted))

    def arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            needed = may_hold(held.value, batch.column(1).to_numpy().view(np.uint64))
            for _, data, bounds in text_groups(batch.column(0).filter(pa.array(needed)).to_pylist()):
                sets = ShingleSets(data, bounds, size)
                edges = pa.array(np.append(sets.offsets, len(sets.hashes)), pa.int32())
                found = pa.RecordBatch.from_arrays(
                    [signed(sets.keys), pa.ListArray.from_arrays(edges, signed(sets.hashes))], ["k", "s"])
                yield found.filter(pa.array(may_hold(named.value, sets.keys)))

    return texts.select("text", "h").mapInArrow(arrays, "k long, s array<long>")


def verify(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those (a, b) pairs of set keys whose (k, s) sets are similar, by intersecting the arrays."""
    found = sets.dropDuplicates(["k"])
    both = (pairs.join(found.select(F.col("k").alias("a"), F.col("s").alias("x")), "a")
            .join(found.select(F.col("k").alias("b"), F.col("s").alias("y")), "b"))
    common = F.size(F.array_intersect("x", "y"))
    return both.where(similar(F.size("x"), F.size("y"), common, percent)).select("a", "b")


def components(links: DataFrame) -> DataFrame:
    """(node, label): each linked node with the smallest node it is connected to.

    Every round hangs each node's larger neighbours, then its smaller ones, on the
    smallest of them, until all links lead straight to a label."""
    def hang(edges: DataFrame, larger: bool) -> DataFrame:
        """On each node u's smallest neighbour (or u): its larger neighbours, or u and its smaller ones."""
        ways = edges.union(edges.select("b", "a")) if larger else edges
        least = ways.groupBy("a").agg(F.min("b").alias("m")).select(
            F.col("a").alias("u"), F.least("a", "m").alias("m")).checkpoint()
        moved = ways.join(least, F.col("a") == F.col("u"))
        if larger:
            moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        else:
            moved = moved.select(F.col("b").alias("a"), F.col("m").alias("b")).union(
                least.select(F.col("u").alias("a"), F.col("m").alias("b")))
        return moved.where("a != b").distinct()

    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct().checkpoint()
    while True:
        edges = hang(hang(edges, True).checkpoint(), False).checkpoint()
        free_finished(edges.sparkSession)
        labels, inner = edges.groupBy("a").count(), edges.select(F.col("b").alias("a")).distinct()
        if labels.where("count > 1").isEmpty() and edges.join(inner, "a", "left_semi").isEmpty():
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("label")).union(
        edges.select("b", "b").distinct()).checkpoint()
