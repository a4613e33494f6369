"""Exact top-k inner-product search by distributed histogram selection.

Every candidate is scored against a block of queries.  A first histogram of each
query's scores shows which bin holds its k-th best one; the bin is split again
until it is a single value.  A last pass keeps the scores above that value and,
of those equal to it, the smallest ids.  A task reports only the top bins that
together hold k of its scores, so a query costs at most k rows a task and pass.

Components become floor(scale * x).  Vectors that are null, or hold null or
non-finite components, take no part; vectors meet only those of their length.
Of repeated ids, the smallest vector counts.  Scores must stay below 2^61.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.session import ensure_checkpoint_dir

BINS = 512
QUERY_BLOCK = 4096
_CELLS = 1 << 21
RESULT = "query_id long, rank int, vec_id long, score long"


def _matrix(batch: pa.RecordBatch, size: int) -> np.ndarray:
    flat = batch.column(1).flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(batch), size)


def usable(vectors: DataFrame, key: str, vector: str, scale: int) -> DataFrame:
    """(id, v) with whole-number components, one row an id."""
    x = F.transform(F.col(vector), lambda x: x.cast("double"))
    fine = F.forall(x, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    return (vectors.where(F.col(key).isNotNull() & F.coalesce(fine, F.lit(False)))
            .select(F.col(key).cast("long").alias("id"), F.transform(x, lambda x: F.floor(x * scale)).alias("v"))
            .groupBy("id").agg(F.min("v").alias("v")))


class _Block:
    """A block of queries of one length, with what is known of each k-th score."""

    def __init__(self, ids: np.ndarray, matrix: np.ndarray, bound: int, k: int):
        self.ids, self.k = ids, k
        self.kind = np.float64 if bound < 2**53 else np.int64  # both exact
        self.matrix = matrix.astype(self.kind).T.copy()
        self.low = np.full(len(ids), -bound, np.int64)
        self.span = 2 * bound + 1  # of the scores still in question, from low on
        self.above = np.zeros(len(ids), np.int64)

    @property
    def width(self) -> int:
        return -(-self.span // BINS)

    def scores(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Candidate ids and their scores, a few rows at a time; a query's own row is marked."""
        step = max(1, _CELLS // len(self.ids))
        for batch in batches:
            ids = batch.column(0).to_numpy()
            rows = _matrix(batch, len(self.matrix))
            for at in range(0, len(ids), step):
                part = ids[at:at + step]
                found = (rows[at:at + step].astype(self.kind) @ self.matrix).astype(np.int64)
                yield part, found, part[:, None] != self.ids

    def histogram(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(self.ids) * BINS, np.int64)
        offset = np.arange(len(self.ids)) * BINS
        for _, found, other in self.scores(batches):
            above = found - self.low
            counts += np.bincount((above // self.width + offset)[(above >= 0) & (above < self.span) & other],
                                  minlength=len(counts))
        counts = counts.reshape(-1, BINS)[:, ::-1]
        needed = (np.cumsum(counts, 1) - counts < self.k) & (counts > 0)
        query, at = np.nonzero(needed)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (query, BINS - 1 - at, counts[query, at])],
                                         ["query", "bin", "n"])

    def best(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ties: list[list] = [[] for _ in self.ids]
        spare = self.k - self.above
        for ids, found, other in self.scores(batches):
            row, query = np.nonzero((found > self.low) & other)
            yield self._rows(query, ids[row], found[row, query])
            row, query = np.nonzero((found == self.low) & other)
            order = np.lexsort((ids[row], query))
            row, query = row[order], query[order]
            starts = np.searchsorted(query, query)
            first = np.arange(len(query)) - starts < spare[query]
            for q, i in zip(query[first].tolist(), ids[row[first]].tolist()):
                ties[q].append(i)
            for q in set(query.tolist()):
                ties[q] = sorted(ties[q])[:spare[q]]
        query = np.repeat(np.arange(len(ties)), [len(t) for t in ties])
        yield self._rows(query, np.array([i for t in ties for i in t], np.int64), self.low[query])

    def _rows(self, query: np.ndarray, ids: np.ndarray, found: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (self.ids[query], ids, found)],
                                          ["query_id", "vec_id", "score"])


def _search_block(vectors: DataFrame, block: _Block) -> DataFrame:
    best_first = Window.partitionBy("query").orderBy(F.desc("bin"))
    while block.span > 1:
        counts = (vectors.mapInArrow(block.histogram, "query long, bin long, n long")
                  .groupBy("query", "bin").agg(F.sum("n").alias("n")))
        summed = counts.withColumn("above", F.sum("n").over(best_first) - F.col("n"))
        left = F.lit(block.k) - F.element_at(F.lit(block.above.tolist()), F.col("query").cast("int") + 1)
        kth = (summed.where(F.col("above") < left).groupBy("query")
               .agg(F.min_by(F.struct("bin", "above"), "bin").alias("x")).select("query", "x.*").collect())
        for query, at, above in kth:
            block.low[query] += at * block.width
            block.above[query] += above
        block.span = block.width
    found = vectors.mapInArrow(block.best, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= block.k).select("query_id", "rank", "vec_id", "score")


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, key: str = "vec_id", vector: str = "embedding",
          scale: int = 256) -> DataFrame:
    """(query_id, rank, vec_id, score): the k best rows for each row that ``is_query`` marks.

    ``is_query`` is a condition on column ``id``.  Queries are taken in blocks of at
    most ``QUERY_BLOCK``, the only vectors that pass through the driver."""
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    table = usable(vectors, key, vector, scale).withColumn("size", F.size("v")).checkpoint()
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x.cast("double") * x))
    blocks = (table.where(is_query).groupBy("size").agg(F.count(F.lit(1)).alias("n"), F.max(norm).alias("norm"))
              .join(table.groupBy("size").agg(F.max(norm).alias("all")), "size").orderBy("size").collect())
    out = spark.createDataFrame([], RESULT)
    for size, n, norm_queries, norm_all in blocks:
        same = table.where(F.col("size") == size).select("id", "v")
        bound = min(int(norm_queries * norm_all * (1 + 1e-9)) + 1, 2**61)
        parts = -(-n // QUERY_BLOCK)
        edges = same.where(is_query).approxQuantile("id", [i / parts for i in range(1, parts)], 0.1 / parts) if parts > 1 else []
        for low, high in zip([None, *edges], [*edges, None]):
            inside = is_query
            inside = inside if low is None else inside & (F.col("id") >= int(low))
            inside = inside if high is None else inside & (F.col("id") < int(high))
            rows = same.where(inside).orderBy("id").collect()
            if rows:
                ids, matrix = np.array([r[0] for r in rows], np.int64), np.array([r[1] for r in rows], np.int64)
                found = _search_block(same, _Block(ids, matrix.reshape(len(ids), size), bound, k))
                out = out.union(found)
    return out
