"""Near-duplicate groups of documents by an exact n-gram Jaccard join.

A document is the set of its word shingles.  Documents that share a rare shingle
meet in tiles, one for each such shingle and band of set sizes; sets in bands
further apart cannot be similar.  Each set carries a hashed bitmap in which every
shingle flips one bit.  Differing bits bound the overlap of two sets from above,
so most pairs of a tile end there; the others are decided exactly by intersecting
their sorted shingle arrays.

Copies are one set from the start.  Each set is first held against two others, the
likeliest of the smallest sets of its tiles and the likeliest of sets taken from them
at random.  That joins large groups of near copies in a number of pairs that grows
with the group, not its square.  After that only pairs of sets that are not yet
connected are compared, so no link between groups is lost.

Sets are named by a 64-bit hash.  Null and blank texts have no shingles, and link
with nothing.  Repeated rows link as copies, one result row each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.set_join import (bitmaps, common_shingles, components, ends_of, first_seen, free_finished, may_hold,
                                     membership_filter, overlap_bound, read_sets, signed, similar, tiles, verify,
                                     whole_texts)
from fleetpulse.llm.text_hash import ShingleSets, text_groups
from fleetpulse.session import ensure_checkpoint_dir

BITMAP_WORDS = 8
WIDE_WORDS = 64
_BITS = [f"b{i}" for i in range(BITMAP_WORDS)]
_BAND = 1.34  # sizes of similar sets differ by a factor of at most 4/3


def _still_possible(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The (a, b) pairs whose wide bitmaps, which also tell long documents apart, allow a link."""
    sets = sets.where("wide is not null")
    for end in "ab":
        pairs = pairs.join(sets.select(F.col("node").alias(end), F.col("n").alias("n_" + end), F.col("wide").alias("w_" + end)), end)
    differing = F.aggregate(F.zip_with("w_a", "w_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda s, x: s + x)
    overlap = F.least("n_a", "n_b", F.floor((F.col("n_a") + F.col("n_b") - differing) / 2))
    return pairs.where(similar(F.col("n_a"), F.col("n_b"), overlap, percent)).select("a", "b").checkpoint()


def _links(pairs: DataFrame, sets: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The similar ones of the (a, b) pairs; only the texts of their sets are hashed again."""
    pairs = _still_possible(pairs, sets, percent)
    owners = ends_of(pairs).distinct().join(sets, F.col("k") == F.col("node")).select(F.xxhash64("least").alias("h"))
    texts = docs.select("text", F.xxhash64("key").alias("h"))
    return verify(pairs, read_sets(texts, size, owners, ends_of(pairs)), percent).checkpoint()


def _may_link(a: str, b: str, percent: int) -> Column:
    return similar(F.col(f"{a}.n"), F.col(f"{b}.n"), overlap_bound(a, b, _BITS), percent)


def group(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5, percent: int = 75) -> DataFrame:
    """(key, n_shingles, component_id): the smallest key each row is connected to by links
    between documents of at least ``percent`` Jaccard similarity (75 or more)."""
    if percent < 75:
        raise ValueError("bands of set sizes are made for a similarity of 75 percent or more")
    ensure_checkpoint_dir(docs.sparkSession)
    share = docs.sparkSession.sparkContext.broadcast
    docs = docs.select(F.col(text).alias("text"), F.col(key).alias("key"))
    texts = docs.select("text")
    common = share(common_shingles(texts, whole_texts, size))

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        given: set[int] = set()
        for batch in batches:
            for _, data, ends in text_groups(batch.column(0).to_pylist()):
                sets = ShingleSets(data, ends, size)
                token, owner, _ = sets.prefixes(common.value, percent)
                new = first_seen(sets.keys, given)
                token, owner = token[new[owner]], owner[new[owner]]
                yield pa.RecordBatch.from_arrays([signed(token), signed(sets.keys[owner])], ["token", "node"])
            if len(given) > 1_000_000:
                given.clear()

    shared_tokens = tiles(texts.mapInArrow(prefixes, "token long, node long"))
    shared = share(membership_filter(shared_tokens, "token"))
    free_finished(docs.sparkSession)

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(1)
            for first, data, ends in text_groups(batch.column(0).to_pylist()):
                sets = ShingleSets(data, ends, size)
                token, owner, _ = sets.prefixes(common.value, percent)
                keep = may_hold(shared.value, token)
                bounds = np.searchsorted(owner[keep], np.arange(len(ends) + 1))
                yield pa.RecordBatch.from_arrays(
                    [keys.slice(first, len(ends)), signed(sets.keys), pa.array(sets.sizes),
                     *(signed(w) for w in bitmaps(sets, BITMAP_WORDS).T),
                     pa.FixedSizeListArray.from_arrays(signed(bitmaps(sets, WIDE_WORDS).ravel()), WIDE_WORDS)
                     .cast(pa.list_(pa.int64())),
                     pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), signed(token[keep]))], names)

    names = ["key", "node", "n", *_BITS, "wide", "tokens"]
    kind = docs.schema["key"].dataType.simpleString()
    rows = docs.mapInArrow(profile, f"key {kind}, node long, n long, {', '.join(f'{w} long' for w in _BITS)}, "
                                    "wide array<long>, tokens array<long>")
    meets = F.size("tokens") > 0  # others share no rare shingle and need no bitmap
    rows = rows.withColumn("wide", F.when(meets, F.col("wide"))).checkpoint()
    sets = rows.where("n > 0").groupBy("node").agg(F.min("key").alias("least"), *(F.first(c, ignorenulls=True).alias(c) for c in names[2:]))
    sets = sets.checkpoint()
    signature = F.struct("n", *_BITS)
    members = (sets.select("node", signature.alias("s"), F.explode("tokens").alias("token"))
               .join(shared_tokens, "token").checkpoint())

    free_finished(docs.sparkSession)

    pivots = sets.select(F.col("node").alias("pivot"), signature.alias("t"))
    met = members.select("node", "s", F.explode(F.create_map(F.lit(True), "pivot", F.lit(False), "other")).alias("least", "pivot"))
    part = overlap_bound("s", "t", _BITS) / (F.col("s.n") + F.col("t.n"))
    pairs = (met.where("node != pivot").distinct().join(pivots, "pivot").where(_may_link("s", "t", percent))
             .groupBy(F.col("node").alias("a"), "least").agg(F.max(F.struct(part.alias("part"), "pivot")).alias("x"))
             .select("a", F.col("x.pivot").alias("b")).distinct().checkpoint())
    links = _links(pairs, sets, docs, size, percent)
    free_finished(docs.sparkSession)
    near = _unconnected_pairs(members, components(links), percent)
    links = links.union(_links(near, sets, docs, size, percent))
    free_finished(docs.sparkSession)

    labels = sets.select("node", "least").join(components(links), "node", "left").withColumn(
        "label", F.coalesce("label", "node"))
    least = labels.groupBy("label").agg(F.min("least").alias("component_id")).checkpoint()
    named = labels.join(least, "label").select("node", "component_id").checkpoint()
    return (rows.select("key", "n", F.when(F.col("n") > 0, F.col("node")).alias("node")).join(named, "node", "left")
            .select(F.col("key").alias(key), F.col("n").alias("n_shingles"),
                    F.coalesce("component_id", "key").alias("component_id")))


def _unconnected_pairs(members: DataFrame, labels: DataFrame, percent: int) -> DataFrame:
    """Pairs of a tile that may link and are in different components so far.

    One of such a pair is outside the tile's largest component, so only those sets
    are held against all others of their tile."""
    band = F.floor(F.log(F.col("s.n").cast("double")) / F.log(F.lit(_BAND)))
    marked = (members.join(labels, "node", "left")
              .select("token", "node", "s", F.coalesce("label", "node").alias("label"), band.alias("band")).checkpoint())
    largest = (marked.groupBy("token", "label").count().groupBy("token")
               .agg(F.max(F.struct("count", "label")).alias("x")).select("token", F.col("x.label").alias("main")).checkpoint())
    outside = marked.join(largest, "token").where("label != main").select(
        "token", F.explode(F.array(F.col("band") - 1, F.col("band"), F.col("band") + 1)).alias("band"),
        F.col("node").alias("other"), F.col("label").alias("other_label"), F.col("s").alias("t"))
    return (marked.join(outside, ["token", "band"]).where("label != other_label").where(_may_link("s", "t", percent))
            .select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct())
