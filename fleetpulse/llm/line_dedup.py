"""Removal of repeated lines from documents by an exact set-similarity join.

A line is the set of its word shingles, ordered by rarity.  Lines are similar if
the Jaccard similarity of their sets reaches the threshold.  Such lines share one
of their first shingles (prefix filter) at places that leave room for the needed
overlap (positional filter), and their sizes are close (length filter).  Small
hashed bitmaps rule out most of what passes; the rest is verified on the full sets.
Of similar lines the first in order of document key and line number stays: a line
goes if any earlier line, removed or not, is similar to it.

Lines without words always stay.  Null texts stay null; a text may become empty.
Rows of one key are taken as one document and keep the same line numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.set_join import (bitmaps, common_shingles, ends_of, first_seen, free_finished, keep_held, may_hold,
                                     membership_filter, overlap_bound, signed, similar, tiles, verify)
from fleetpulse.llm.text_hash import ShingleSets, text_groups
from fleetpulse.session import ensure_checkpoint_dir

_BITS = [f"b{i}" for i in range(4)]


def line_ends(data: bytes, ends: np.ndarray) -> np.ndarray:
    """Segments that are the lines of the texts."""
    return np.flatnonzero(np.frombuffer(data, np.uint8) == 10) + 1


def _may_match(a: str, b: str, percent: int) -> Column:
    """Whether sets that share a shingle at these positions of their order can be similar."""
    rest = F.least(F.col(f"{a}.n") - F.col(f"{a}.at"), F.col(f"{b}.n") - F.col(f"{b}.at"))
    before = F.least(F.col(f"{a}.at"), F.col(f"{b}.at"))
    overlap = F.least(rest + before, overlap_bound(a, b, _BITS))
    return similar(F.col(f"{a}.n"), F.col(f"{b}.n"), overlap, percent)


def repeated_lines(docs: DataFrame, key: str, text: str, size: int, percent: int) -> DataFrame:
    """(key, lines): the numbers, from 0, of each document's lines that an earlier one repeats."""
    share = docs.sparkSession.sparkContext.broadcast
    docs = docs.select(F.col(text).alias("text"), F.col(key).alias("key"))
    texts = docs.select("text")
    common = share(common_shingles(texts, line_ends, size))

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        given: set[int] = set()
        for batch in batches:
            for _, data, bounds in text_groups(batch.column(0).to_pylist()):
                sets = ShingleSets(data, line_ends(data, bounds), size)
                token, owner, _ = sets.prefixes(common.value, percent)
                new = first_seen(sets.keys, given)
                token, owner = token[new[owner]], owner[new[owner]]
                yield pa.RecordBatch.from_arrays([signed(token), signed(sets.keys[owner])], ["token", "node"])
            if len(given) > 1_000_000:
                given.clear()

    shared_tokens = tiles(texts.mapInArrow(prefixes, "token long, node long")).select("token")
    shared = share(membership_filter(shared_tokens, "token"))
    free_finished(docs.sparkSession)

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every line; what it is compared by stands at the first of equal sets of a task."""
        given: set[int] = set()
        for batch in batches:
            keys = batch.column(1)
            for first, data, bounds in text_groups(batch.column(0).to_pylist()):
                ends = line_ends(data, bounds)
                doc = np.searchsorted(bounds, ends)
                number = np.arange(len(ends)) - np.searchsorted(doc, doc)
                sets = ShingleSets(data, ends, size)
                token, owner, at = sets.prefixes(common.value, percent)
                keep = may_hold(shared.value, token) & first_seen(sets.keys, given)[owner]
                token, owner, at = token[keep], owner[keep], at[keep]
                edges = pa.array(np.searchsorted(owner, np.arange(len(ends) + 1)), pa.int32())
                meets = np.bincount(owner, minlength=len(ends)) > 0  # the other lines are compared with none
                spans = pa.array(np.append(0, np.cumsum(np.where(meets, sets.sizes, 0))), pa.int32())
                bits = pa.array(np.append(0, np.cumsum(meets * len(_BITS))), pa.int32())
                out = pa.RecordBatch.from_arrays(
                    [keys.take(pa.array(doc + first)), pa.array(number), signed(sets.keys), pa.array(sets.sizes),
                     pa.ListArray.from_arrays(edges, signed(token)), pa.ListArray.from_arrays(edges, pa.array(at)),
                     pa.ListArray.from_arrays(bits, signed(bitmaps(sets, len(_BITS), meets).ravel())),
                     pa.ListArray.from_arrays(spans, signed(sets.hashes[meets[sets.owner]]))], names)
                yield out.filter(pa.array(sets.sizes > 0))
            if len(given) > 1_000_000:
                given.clear()

    names = ["key", "line", "node", "n", "tokens", "places", "bits", "shingles"]
    kind = docs.schema["key"].dataType.simpleString()
    rows = docs.where("key is not null").mapInArrow(
        lines, f"key {kind}, line long, node long, n long, tokens array<long>, "
               "places array<long>, bits array<long>, shingles array<long>").checkpoint()
    first = rows.groupBy("node").agg(F.min(F.struct("key", "line")).alias("first")).checkpoint()
    meeting = rows.where(F.size("tokens") > 0)
    stored = meeting.select(F.col("node").alias("k"), F.col("shingles").alias("s"))
    members = (meeting.drop("shingles").dropDuplicates(["node"]).join(first, "node")
               .select("node", "n", "first", *(F.get("bits", F.lit(i)).alias(w) for i, w in enumerate(_BITS)),
                       F.explode(F.arrays_zip("tokens", "places")).alias("x"))
               .select(F.col("x.tokens").alias("token"),
                       F.struct("first", "node", "n", F.col("x.places").alias("at"), *_BITS).alias("s"))
               .join(shared_tokens, "token").checkpoint())
    free_finished(docs.sparkSession)

    # Most repeats show against the first line of their shingle; the rest meet all earlier ones.
    heads = members.groupBy("token").agg(F.min("s").alias("t")).checkpoint()
    pairs = (members.join(heads, "token").where("s.node != t.node").where(_may_match("s", "t", percent))
             .select(F.col("s.node").alias("a"), F.col("t.node").alias("b")).distinct().checkpoint())
    gone = verify(pairs, keep_held(stored, "k", ends_of(pairs)), percent).select(F.col("a").alias("node")).distinct().checkpoint()
    free_finished(docs.sparkSession)
    left = members.withColumn("node", F.col("s.node")).join(gone, "node", "left_anti").select("token", "s")
    earlier = members.select("token", F.col("s").alias("t"))
    others = (left.join(earlier, "token").where("t.first < s.first").where(_may_match("s", "t", percent))
              .select(F.col("s.node").alias("a"), F.col("t.node").alias("b")).distinct()
              .join(pairs, ["a", "b"], "left_anti").checkpoint())
    gone = gone.union(verify(others, keep_held(stored, "k", ends_of(others)), percent).select("a")).distinct()

    free_finished(docs.sparkSession)
    kept = first.join(gone, "node", "left_anti").select("node", "first").checkpoint()
    again = (rows.select("key", "line", "node").join(kept, "node", "left")
             .where(F.col("first").isNull() | (F.struct("key", "line") != F.col("first"))))
    return again.groupBy("key").agg(F.collect_set("line").alias("lines"))


def drop_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5,
                 percent: int = 75, count: str = "n_removed") -> DataFrame:
    """``docs`` without the lines that repeat an earlier one, and how many went."""
    ensure_checkpoint_dir(docs.sparkSession)
    repeated = repeated_lines(docs, key, text, size, percent).withColumnsRenamed({"key": "__line_key", "lines": "__line_lines"})
    lines = F.split(F.col(text), "\n", -1)
    numbers = F.array_except(F.sequence(F.lit(0), F.size("__line_all") - 1), F.transform("__line_lines", lambda i: i.cast("int")))
    out = docs.join(repeated.checkpoint(), F.col(key) == F.col("__line_key"), "left").withColumn("__line_all", lines)
    rest = F.array_join(F.transform(numbers, lambda i: F.get("__line_all", i)), "\n")
    return out.withColumns({text: F.when(F.col("__line_lines").isNull(), F.col(text)).otherwise(rest),
                            count: F.coalesce(F.size("__line_lines"), F.lit(0)).cast("long")}).drop("__line_key", "__line_lines", "__line_all")
