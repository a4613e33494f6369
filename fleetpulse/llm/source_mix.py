"""Mixes the sources of a corpus to target sizes by entropy balancing.

Every document gets a rate, the expected number of its copies in the mix.  Of all rates
that give each source its target words, at the source's usual document length or a wanted
one, those nearest in relative entropy to taking every document once are exponential in
the document's size: rate = exp(a + b * size), with one pair (a, b) a source.  The pairs
maximise a concave dual; each Newton step needs a few sums over the documents, which Spark
takes for all sources at once.  Documents of one source and size have one rate, so the sums
run over counts of sizes.

Rates become whole copies.  A document has its rate's whole part, and some of each source
have one more.  These are chosen by a hash of their id, among the largest documents first:
what a size class takes too much or too little is made up for by the next smaller one.  No
document has more than ``most`` copies.

Null sources are a source.  Documents of size 0 are never taken, nor is a source with target
0 or none.  Equal ids of one size and source are treated alike.  An empty table has an empty mix.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.operators.common import bounded_broadcast
from fleetpulse.session import ensure_checkpoint_dir

_BINS = 1024
_MAX_GROUPS = 100_000


def shared_targets(groups: DataFrame, total: float, most: float = 3.0) -> DataFrame:
    """``groups`` (size, weight, ...) with ``target``: ``total`` shared by weight, where no group
    gets more than ``most`` times its size and the others share what is left over."""
    share = 0.0
    while True:
        full = most * F.col("size") <= F.lit(share) * F.col("weight")
        sums = groups.agg(F.sum(F.when(full, most * F.col("size"))).alias("taken"), F.sum(F.when(~full, F.col("weight"))).alias("weight")).first()
        if not sums["weight"] or (new := (total - (sums["taken"] or 0.0)) / sums["weight"]) <= share:
            return groups.withColumn("target", F.least(most * F.col("size"), share * F.col("weight")).cast("double"))
        share = new


def fit_rates(sizes: DataFrame, targets: DataFrame, tolerance: float = 1e-9, steps: int = 60) -> DataFrame:
    """(group, a, b, mean): the rate of a document is exp(a + b * size / mean).

    ``sizes``: group, size (above 0), n, the number of such documents.  ``targets``: group,
    target in words and optionally ``documents``, their wanted number (by default in proportion)."""
    x = F.col("size") / F.col("mean")
    usual = sizes.groupBy("group").agg(F.sum("n").alias("all"), F.sum(F.col("n") * F.col("size")).alias("words"))
    wanted = F.col("documents") if "documents" in targets.columns else F.col("target") / F.col("words") * F.col("all")
    zero = F.lit(0.0)
    state = (targets.where("target > 0").join(usual, "group")
             .select("group", (F.col("words") / F.col("all")).alias("mean"), F.col("target").cast("double"), wanted.cast("double").alias("documents"),
                     zero.alias("a"), zero.alias("b"), F.lit(False).alias("done")).checkpoint())
    for _ in range(steps):
        rate = F.col("n") * F.exp(F.col("a") + F.col("b") * x)
        sums = (sizes.join(state.where("not done"), "group").groupBy("group")
                .agg(F.sum(rate).alias("h0"), F.sum(rate * x).alias("h1"), F.sum(rate * x * x).alias("h2")))
        words, number = F.col("target") / F.col("mean") - F.col("h1"), F.col("documents") - F.col("h0")  # the gradient
        size = F.col("h0") * F.col("h2") - F.col("h1") * F.col("h1")
        alike = size <= 1e-9 * F.col("h0") * F.col("h2")  # all documents have one size
        da = F.when(alike, words / F.col("h1")).otherwise((F.col("h2") * number - F.col("h1") * words) / size)
        db = F.when(alike, zero).otherwise((F.col("h0") * words - F.col("h1") * number) / size)
        near = F.abs(words) * F.col("mean") <= tolerance * F.col("target")
        near = near & (alike | (F.abs(number) <= tolerance * F.col("documents")))
        shorter = F.least(F.lit(1.0), 2.0 / F.greatest(F.abs(da), F.abs(db), F.lit(1e-300)))
        state = (state.join(sums, "group", "left")
                 .select("group", "mean", "target", "documents",
                         *((F.col(c) + F.when(F.col("h0").isNull() | near, zero).otherwise(d * shorter)).alias(c) for c, d in (("a", da), ("b", db))),
                         (F.col("done") | F.col("h0").isNull() | near).alias("done")).checkpoint())
        if state.where("not done").isEmpty():
            break
    return state.select("group", "a", "b", "mean")


def _cuts(rows: pd.DataFrame) -> pd.DataFrame:
    """Of one source's (octave, bin, words, expected): the bin from which on documents of each octave have one copy more."""
    out, owed = [], 0.0
    for octave, part in sorted(rows.groupby("octave"), reverse=True):
        part = part.sort_values("bin", ascending=False)
        owed += part["expected"].sum()
        taken = np.append(0.0, part["words"].to_numpy().cumsum())
        k = int(np.abs(taken - owed).argmin())
        owed -= taken[k]
        out.append((rows["group"].iloc[0], octave, part["bin"].iloc[k - 1] if k else 2 * _BINS))
    return pd.DataFrame(out, columns=["group", "octave", "cut"])


def mix(docs: DataFrame, targets: DataFrame, key: str = "doc_id", group: str = "source", size: str = "size", most: int = 3) -> DataFrame:
    """``docs`` with ``copies``, how often each document is in the mix; a column of that name is replaced.

    ``targets`` has the group column, ``target`` and optionally ``documents`` (see ``fit_rates``)."""
    ensure_checkpoint_dir(docs.sparkSession)
    name = F.struct(F.col(group)).alias("group")  # a struct is never null, so null sources join
    wanted = targets.select(name, *(c for c in ("target", "documents") if c in targets.columns))
    sizes = docs.where(F.col(size) > 0).groupBy(name, F.col(size).alias("size")).agg(F.count(F.lit(1)).alias("n")).checkpoint()
    rates = fit_rates(sizes, wanted).withColumnsRenamed({"group": "__group", "a": "__a", "b": "__b", "mean": "__mean"})

    rate = F.least(F.lit(float(most)), F.exp(F.col("__a") + F.col("__b") * F.col(size) / F.col("__mean")))
    rate = rate.cast("float").cast("double")  # sums in another order change the last digits only
    rated = (docs.drop("copies").join(bounded_broadcast(rates, _MAX_GROUPS), F.struct(F.col(group)) == F.col("__group"), "left")
             .withColumn("__rate", F.when(F.col(size) > 0, F.coalesce(rate, F.lit(0.0))).otherwise(0.0)))
    whole, chance = F.floor("__rate"), F.pmod(F.xxhash64(F.col(key), F.col(size)), F.lit(1 << 30)) / float(1 << 30)
    place = F.floor((F.col("__rate") - whole + 1 - chance) * (_BINS / 2)).cast("int")
    rated = rated.withColumns({"__octave": F.floor(F.log2(F.col(size).cast("double"))).cast("int"), "__bin": place})
    open_ = (whole < most) & (F.col("__rate") > 0)
    counts = (rated.where(open_).groupBy(F.col("__group").alias("group"), F.col("__octave").alias("octave"), F.col("__bin").alias("bin"))
              .agg(F.sum(F.col(size).cast("double")).alias("words"), F.sum(F.col(size) * (F.col("__rate") - whole)).alias("expected")))
    kind = sizes.schema["group"].dataType.simpleString()
    cuts = counts.groupBy("group").applyInPandas(_cuts, f"group {kind}, octave int, cut int").checkpoint()
    cuts = cuts.withColumnsRenamed({"group": "__cut_group", "octave": "__cut_octave", "cut": "__cut"})
    found = rated.join(bounded_broadcast(cuts, _MAX_GROUPS), (F.col("__group") == F.col("__cut_group")) & (F.col("__octave") == F.col("__cut_octave")), "left")
    copies = whole + F.when(open_ & (F.col("__bin") >= F.col("__cut")), 1).otherwise(0)
    return found.withColumn("copies", copies.cast("int")).select(*(c for c in docs.columns if c != "copies"), "copies")
