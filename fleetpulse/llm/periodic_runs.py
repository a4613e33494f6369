"""Stretches of a text in which the same words come round again and again.

A run is a stretch of consecutive words with smallest period q, at least ``least``
words and two periods long, that no neighbouring word extends.  The search is tiled
by scale.  Each octave of periods (1, 2-3, 4-7, ...) cuts a text into overlapping
tiles a few periods wide, and only tiles in which a phrase soon recurs travel on.
A tile is solved by itself: at boundaries one period apart at most, Z-values say how
far the words before and after the boundary agree with those a period further on,
for all periods of the octave at once.  The stretches found are then shuffled by
text and period, and those that overlap across tiles are joined.

A text is named by its MD5 digest, so copies are solved once a task and a text with
many copies weighs no more than one.  Null and blank texts have no runs and collapse
to the empty text.  Repeated rows get equal results, one row each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.llm.text_hash import _BASE as BASE
from fleetpulse.llm.text_hash import mix, text_groups, word_hashes
from fleetpulse.session import ensure_checkpoint_dir

TILE_WORDS = 4096
_MAX_SEEN = 1_000_000
_BATCH_WORDS = 1 << 20
RUNS = "array<struct<start:long,length:long,period:long>>"


def tiles(words: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """(octave, start, end) of the tiles that can hold part of a run.

    Octave k stands for the periods from 2^k to 2^(k+1) - 1.  A run holds a phrase of
    2^k words (4 for short periods) that comes again within 2^(k+1) words, and
    neighbouring tiles share four such lengths, so both see enough of a run that
    crosses them."""
    grams, size, octave = words, 1, 0
    while 2 << octave <= len(words):
        while size < max(4, 1 << octave):  # phrases of twice the size from two halves
            grams = mix(grams[:len(grams) - size] * np.uint64(0x9FB21C651E98DF25) + grams[size:]) if len(grams) > size else grams[:0]
            size *= 2
        order = np.argsort(grams, kind="stable")
        again = np.flatnonzero(grams[order[1:]] == grams[order[:-1]])
        if not len(again):
            return  # no longer phrase recurs either
        near = again[order[again + 1] - order[again] < 2 << octave]
        step, overlap = max(TILE_WORDS, 8 << octave), max(4 << octave, 2 * least)
        at = order[near]
        for number in np.unique(np.concatenate([at // step, np.maximum(at - overlap, 0) // step])).tolist():
            yield octave, number * step, min(number * step + step + overlap, len(words))
        octave += 1


class Phrases:
    """Equality of stretches of words by polynomial prefix hashes."""

    def __init__(self, words: np.ndarray):
        self.n = len(words)
        self.powers = np.cumprod(np.append(np.uint64(1), np.full(self.n, BASE, np.uint64)))
        self.total = np.append(np.uint64(0), np.cumsum(words * self.powers[:-1]))

    def equal(self, at: np.ndarray, shift: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether the words from ``at`` on equal those ``shift`` further on."""
        first = self.total[at + length] - self.total[at]
        return first * self.powers[shift] == self.total[at + shift + length] - self.total[at + shift]

    def reach(self, at: np.ndarray, shift: np.ndarray, forward: bool) -> np.ndarray:
        """Z-values: how many words from ``at`` on (or before it) equal those ``shift`` further on."""
        low, high = np.zeros_like(at), self.n - at - shift if forward else at.copy()
        while (low < high).any():
            middle = (low + high + 1) // 2
            same = self.equal(at if forward else at - middle, shift, middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low


def _is_primitive(phrases: Phrases, start: int, length: int, period: int) -> bool:
    """Whether a stretch with this period has no smaller one, which would divide it."""
    rest, prime = period, 2
    while rest > 1:
        if prime * prime > rest:
            prime = rest
        if rest % prime == 0:
            part = np.array([period // prime])
            if phrases.equal(np.array([start]), part, length - part)[0]:
                return False
            while rest % prime == 0:
                rest //= prime
        prime += 1
    return True


def solve(words: np.ndarray, octave: int, least: int) -> Iterator[tuple[int, int, int]]:
    """(start, length, period) of the longest stretches of the tile for each smallest period of the octave."""
    low, n, phrases = 1 << octave, len(words), Phrases(words)
    after, stretch = np.append(words, np.uint64(0)), max(low, 1 << 16)
    for first in range(0, n, stretch):
        boundaries = np.arange(first, min(first + stretch, n), low)
        at, shift = np.repeat(boundaries, low), np.tile(np.arange(low, 2 * low), len(boundaries))
        fits = at + shift <= n
        at, shift = at[fits], shift[fits]
        touch = ((at + shift < n) & (words[at] == after[at + shift])) | ((at > 0) & (words[at - 1] == words[at + shift - 1]))
        at, shift = at[touch], shift[touch]
        before, behind = phrases.reach(at, shift, False), phrases.reach(at, shift, True)
        found = before + behind >= np.maximum(shift, least - shift)
        stretches = np.stack([at - before, before + behind + shift, shift])[:, found]
        # A stretch with several periods here has a smaller one; the least is enough to tell.
        stretches = np.unique(stretches, axis=1)
        new = np.ones(stretches.shape[1], bool)
        new[1:] = (stretches[:2, 1:] != stretches[:2, :-1]).any(axis=0)
        for start, length, period in stretches[:, new].T.tolist():
            if _is_primitive(phrases, start, length, period):
                yield start, length, period


def stitched(parts: DataFrame) -> DataFrame:
    """(name, start, length, period): overlapping (name, period, start, stop) stretches as one.

    Two runs of one period share fewer words than the period, so stretches that share
    as many belong together."""
    order = Window.partitionBy("name", "period").orderBy("start", "stop")
    reach = F.max("stop").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(reach - F.col("start") < F.col("period"), F.lit(True)).cast("long")
    marked = parts.withColumn("_opens", opens).withColumn("_run", F.sum("_opens").over(order))
    return (marked.groupBy("name", "period", "_run").agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
            .select("name", "start", (F.col("stop") - F.col("start")).alias("length"), "period"))


def find_runs(texts: DataFrame, least: int = 12) -> DataFrame:
    """(name, runs): the runs of each text that has any, by start and period, under its MD5 digest.

    ``texts`` has the single column ``text``."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[str] = set()
        for batch in batches:
            names = batch.column(1).to_pylist()
            for first, data, ends in text_groups(batch.column(0).to_pylist()):
                words, starts = word_hashes(data, fold_case=False)
                bounds = np.append(0, np.searchsorted(starts, ends))
                waiting, size = [], 0
                for i, name in enumerate(names[first:first + len(ends)]):
                    own = words[bounds[i]:bounds[i + 1]]
                    if len(own) < least or name in seen:
                        continue
                    seen.add(name)
                    found = list(tiles(own, least))
                    codes = np.unique(own, return_inverse=True)[1].astype(np.int32) if found else None  # small numbers travel lighter
                    for octave, start, end in found:
                        waiting.append((name, octave, start, codes[start:end]))
                        size += end - start
                        if size > _BATCH_WORDS:
                            yield packed(waiting)
                            waiting, size = [], 0
                if waiting:
                    yield packed(waiting)
            if len(seen) > _MAX_SEEN:
                seen.clear()

    def packed(rows: list[tuple]) -> pa.RecordBatch:
        names, octaves, starts, words = zip(*rows)
        edges = pa.array(np.cumsum([0, *map(len, words)]), pa.int32())
        return pa.RecordBatch.from_arrays([pa.array(names), pa.array(octaves, pa.int32()), pa.array(starts, pa.int64()),
                                           pa.ListArray.from_arrays(edges, pa.array(np.concatenate(words)))], columns)

    def solved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for name, octave, start, words in zip(*(batch.column(i).to_pylist() for i in range(3)), batch.column(3)):
                for at, length, period in solve(mix(words.values.to_numpy().astype(np.uint64)), octave, least):
                    found.append({"name": name, "period": period, "start": start + at, "stop": start + at + length})
            yield pa.RecordBatch.from_pylist(found, schema)

    schema = pa.schema([("name", pa.string()), ("period", pa.int64()), ("start", pa.int64()), ("stop", pa.int64())])
    columns = ["name", "octave", "start", "words"]
    cutting = texts.select("text", F.md5(F.col("text").cast("binary")).alias("name")).where("text is not null")
    pieces = cutting.mapInArrow(cut, "name string, octave int, start long, words array<int>")
    parts = pieces.repartition("name", "octave", "start").mapInArrow(solved, "name string, period long, start long, stop long")
    return stitched(parts).groupBy("name").agg(F.array_sort(F.collect_list(F.struct("start", "length", "period"))).alias("runs"))


def collapse_runs(docs: DataFrame, text: str = "text", least: int = 12, runs: str = "runs", collapsed: str = "collapsed") -> DataFrame:
    """``docs`` with the runs of each text (empty if none) and the text without their repeats:
    every word that lies in a run after its first period is left out, and one space parts
    the words that stay.  Columns named ``runs`` or ``collapsed`` are replaced."""
    @F.pandas_udf("string")
    def without(texts: pd.Series, repeats: pd.Series, ends: pd.Series) -> pd.Series:
        out = []
        for t, first, last in zip(texts, repeats, ends):
            words = (t or "").encode("utf-8", "surrogatepass").split()  # parted at ASCII white space only
            if first is not None:
                edges = np.zeros(len(words) + 1, np.int64)
                np.add.at(edges, first, 1)
                np.add.at(edges, last, -1)
                words = [w for w, inside in zip(words, np.cumsum(edges).tolist()) if not inside]
            out.append(b" ".join(words).decode("utf-8", "surrogatepass"))
        return pd.Series(out, dtype=object)

    ensure_checkpoint_dir(docs.sparkSession)
    found = find_runs(docs.select(F.col(text).alias("text")), least).select(F.col("name").alias("__run_name"), F.col("runs").alias("__runs"))
    name = F.md5(F.col(text).cast("binary"))
    out = docs.withColumn("__text_name", name).join(found.hint("shuffle_hash"), F.col("__text_name") == F.col("__run_name"), "left")
    short = without(F.col(text), F.transform("__runs", lambda r: r["start"] + r["period"]), F.transform("__runs", lambda r: r["start"] + r["length"]))
    return out.withColumns({runs: F.coalesce("__runs", F.array().cast(RUNS)), collapsed: short}).drop(
        "__text_name", "__run_name", "__runs")
