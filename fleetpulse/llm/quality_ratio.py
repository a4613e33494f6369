"""Quality rules: base counts of a text and an n-gram likelihood ratio.

The base rules reject texts of too few words and texts in which most words stand
in repeated three-word windows.  The rest are judged by how much likelier their
n-grams are in trusted texts than in the raw corpus.  An n-gram is one or two
neighbouring word forms: a word with every run of small letters, of capitals and
of digits shortened to one sign, so the judgement rests on how text is written,
not on its language.  n-grams are hashed to a fixed number of buckets; two
smoothed multinomials over the buckets give each n-gram its log-likelihood
ratio, and a text is kept if the mean over its n-grams reaches the threshold.

Everything is built from Spark's own functions.  Null and empty texts have no
words and fail the base rules.  Repeated rows are judged alike, one row each.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
BUCKETS = 1 << 13
SLOTS = 1 << 18


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))


def _repeated_window_words(w: Column) -> Column:
    """How many words lie in a three-word window that the text has twice or more."""
    def count(w: Column) -> Column:
        n = F.size(w)
        windows = F.transform(F.sequence(F.lit(0), n - 3),
                              lambda i: F.struct(F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)).alias("h"),
                                                 i.alias("i")))
        return _let(windows, repeats)

    def repeats(windows: Column) -> Column:
        unique = F.size(F.array_distinct(F.transform(windows, lambda x: x["h"]))) == F.size(windows)
        return F.when(unique, F.lit(0)).otherwise(_let(F.sort_array(windows), covered))

    def covered(s: Column) -> Column:
        twice = F.filter(s, lambda x, k: (x["h"] == F.get(s, k - 1)["h"]) | (x["h"] == F.get(s, k + 1)["h"]))
        return _let(F.transform(twice, lambda x: x["i"]), lambda at: F.size(F.array_distinct(F.concat(
            at, F.transform(at, lambda i: i + 1), F.transform(at, lambda i: i + 2)))))

    return F.when(F.size(w) < 4, F.lit(0)).otherwise(_let(w, count)).cast("long")


def _repeated_lines(text: Column) -> Column:
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n", -1), lambda x: x.rlike(WORD))
    return _let(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long"))


def base_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the base counts and ``base_failed``; columns of these names are replaced."""
    t = F.coalesce(F.col(text), F.lit(""))
    out = docs.withColumn("__words", words(F.col(text)))
    out = out.withColumns({
        "n_words": F.size("__words").cast("long"),
        "word_chars": F.length(F.translate(t, " \t\n\x0b\f\r", "")).cast("long"),
        "n_symbols": (F.length(t) - F.length(F.translate(t, SYMBOLS, ""))).cast("long"),
        "n_dup_lines": _repeated_lines(F.col(text)),
        "n_repeat_words": _repeated_window_words(F.col("__words")),
    })
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return out.withColumn("base_failed", failed).drop("__words")


def form_ngrams(text: Column) -> Column:
    """Buckets of the text's word-form n-grams, one entry for each occurrence."""
    forms = F.coalesce(text, F.lit(""))
    for letters, sign in ((r"[\p{Ll}\p{Lo}\p{M}]+", "a"), (r"\p{Lu}+", "A"), (r"\p{N}+", "0")):
        forms = F.regexp_replace(forms, letters, sign)

    def grams(w: Column) -> Column:
        return F.flatten(F.transform(w, lambda x, i: F.array(*(
            F.pmod(h, F.lit(BUCKETS)).cast("int") for h in (
                F.xxhash64(x), F.xxhash64(x, F.get(w, i + 1)))))))

    return _let(F.regexp_extract_all(forms, F.lit(WORD), F.lit(0)), grams)


def fit_ratios(docs: DataFrame, trusted: DataFrame, key: str = "doc_id", text: str = "text",
               clip: float = 4.0) -> list[float]:
    """Log-likelihood ratio of each bucket: trusted texts against the whole corpus.  Without
    trusted texts nothing tells n-grams apart and all ratios are 0, so the base rules decide.

    The raw counts cover all rows of ``docs``; the trusted ones all those whose key is
    in ``trusted``.  Keys fall into a fixed number of slots, and texts in slots without a
    trusted key are not moved for the join."""
    def slot(key: str) -> Column:
        return F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(SLOTS)).alias("_slot")

    keys = trusted.where(F.col(key).isNotNull()).select(F.col(key).alias("_key")).distinct().withColumn("_trusted", F.lit(1))
    slots = F.broadcast(keys.select(slot("_key")).distinct())
    texts = docs.select(F.col(key).alias("_doc"), F.col(text).alias("text"), slot(key))
    possible = texts.join(slots, "_slot", "left_semi").join(keys, F.col("_doc") == F.col("_key"), "left")
    others = texts.join(slots, "_slot", "left_anti")
    marked = possible.select("text", "_trusted").union(others.select("text", F.lit(None).cast("int")))
    grams = marked.select(F.explode(form_ngrams(F.col("text"))).alias("bucket"), F.coalesce("_trusted", F.lit(0)).alias("t"))
    found = grams.groupBy("bucket").agg(F.count(F.lit(1)).alias("raw"), F.sum("t").alias("trusted")).collect()
    if not any(r["trusted"] for r in found):
        return [0.0] * BUCKETS
    raw_total = sum(r["raw"] for r in found) + BUCKETS
    trusted_total = sum(r["trusted"] for r in found) + BUCKETS
    ratios = [0.0] * BUCKETS
    for r in found:
        value = math.log((r["trusted"] + 1) / trusted_total) - math.log((r["raw"] + 1) / raw_total)
        ratios[r["bucket"]] = round(max(-clip, min(clip, value)), 4)
    return ratios


def judge(docs: DataFrame, ratios: list[float], threshold: float = -0.5, text: str = "text") -> DataFrame:
    """``docs`` with the base counts, ``quality_ratio`` (mean log-likelihood ratio an
    n-gram, null without words) and ``kept``."""
    table = F.from_json(F.lit("[" + ",".join(map(str, ratios)) + "]"), "array<double>")
    total = F.aggregate(form_ngrams(F.col(text)), F.lit(0.0), lambda s, b: s + F.get(table, b))
    out = base_counts(docs, text).withColumn(
        "quality_ratio", F.when(F.col("n_words") > 0, total / (2 * F.col("n_words"))))
    return out.withColumn("kept", ~F.col("base_failed") & F.coalesce(F.col("quality_ratio") >= threshold, F.lit(False)))
