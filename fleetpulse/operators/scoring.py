"""Scores: class and tier assignment and the keyed upsert into the score table.

The upsert is a full outer join of stored scores and the new run on
``asset_id``.  A matched marker (not ``coalesce``) decides which side wins, so
a NULL in the new run overwrites.  Matched assets keep their stored
``top_contributing_feature``; stored assets absent from the run are untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetpulse.functions.scoring import DEFAULT_TIER_CUTS, predicted_class, risk_tier, stored_probability
from fleetpulse.schemas import SCORE_NAMES

UPDATED_COLUMNS = ["model_version", "predicted_probability", "predicted_class", "risk_tier", "scored_at"]


def assign_scores(df: DataFrame, p_col: str, model_version: str, scored_at,
                  cuts=DEFAULT_TIER_CUTS) -> DataFrame:
    """Turn a raw probability column into the stored score columns.

    NaN probabilities are rejected (Spark ranks NaN above every cut)."""
    p = F.col(p_col)
    checked = F.when(F.isnan(p), F.raise_error(F.lit("NaN failure probability"))).otherwise(p)
    return df.select(
        "asset_id",
        F.lit(model_version).alias("model_version"),
        stored_probability(checked).alias("predicted_probability"),
        predicted_class(checked).alias("predicted_class"),
        risk_tier(checked, cuts).alias("risk_tier"),
        F.lit(None).cast("string").alias("top_contributing_feature"),
        F.lit(scored_at).cast("timestamp").alias("scored_at"))


def standin_probability(df: DataFrame) -> DataFrame:
    """A transparent rule-based stand-in score used when no model is trained:
    least(0.99999, (2*fault codes + 3*unscheduled repairs) / 20), NULLs as 0."""
    raw = (F.lit(2) * F.coalesce(F.col("active_fault_code_count"), F.lit(0))
           + F.lit(3) * F.coalesce(F.col("unscheduled_repair_count_last_12m"), F.lit(0)))
    p = F.least(F.lit(0.99999).cast(T.DecimalType(6, 5)),
                (raw.cast(T.DecimalType(20, 0)) / F.lit(20)).cast(T.DecimalType(20, 5)))
    return df.withColumn("_p", p.cast(T.DecimalType(20, 5)))


def assert_unique_keys(df: DataFrame, key: str = "asset_id") -> None:
    """Fail when the key repeats or is NULL (one aggregate, map-side combined)."""
    bad = (df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
           .where((F.col("_n") > 1) | F.col(key).isNull()).limit(1).collect())
    if bad:
        raise ValueError(f"{key} repeats or is NULL, e.g. {bad[0][key]!r}")


def upsert_scores(existing: DataFrame, new: DataFrame) -> DataFrame:
    """Insert new assets, refresh matched ones, keep all other stored rows."""
    old = existing.select(*SCORE_NAMES).withColumn("_old", F.lit(True))
    fresh = new.select(*SCORE_NAMES).withColumn("_new", F.lit(True))
    o = old.alias("o")
    n = fresh.alias("n")
    j = o.join(n, F.col("o.asset_id") == F.col("n.asset_id"), "full_outer")
    is_new = F.col("n._new").isNotNull()
    cols = [F.when(is_new, F.col("n.asset_id")).otherwise(F.col("o.asset_id")).alias("asset_id")]
    for c in SCORE_NAMES[1:]:
        if c == "top_contributing_feature":
            cols.append(F.when(F.col("o._old").isNotNull(), F.col("o." + c))
                        .otherwise(F.col("n." + c)).alias(c))
        else:
            cols.append(F.when(is_new, F.col("n." + c)).otherwise(F.col("o." + c)).alias(c))
    return j.select(*cols)


def tier_migration(old: DataFrame, new: DataFrame) -> DataFrame:
    """Counts of (old tier, new tier) over the assets of the new table."""
    o = old.select(F.col("asset_id").alias("_oid"), F.col("risk_tier").alias("_old_tier"))
    n = new.select("asset_id", F.col("risk_tier").alias("_new_tier"))
    j = n.join(o, n["asset_id"] == o["_oid"], "left")
    return (j.select(F.coalesce(F.col("_old_tier"), F.lit("Unscored")).alias("old_tier"),
                     F.coalesce(F.col("_new_tier"), F.lit("Unscored")).alias("new_tier"))
            .groupBy("old_tier", "new_tier").agg(F.count(F.lit(1)).alias("assets")))


def stale_scores(scores: DataFrame, curated_latest: DataFrame, raw: DataFrame) -> DataFrame:
    """Stored scores whose asset is not curated in the latest snapshot."""
    current = curated_latest.select("asset_id").distinct()
    stale = scores.join(current, "asset_id", "left_anti")
    last_seen = (raw.where(F.col("asset_id").isNotNull()).groupBy("asset_id")
                 .agg(F.max("snapshot_date").alias("last_seen_snapshot")))
    return (stale.join(last_seen, "asset_id", "left")
            .select("asset_id", "model_version", "risk_tier", "scored_at", "last_seen_snapshot"))


def class_from_stored(scores: DataFrame) -> DataFrame:
    return scores.select("asset_id", "predicted_probability",
                         predicted_class(F.col("predicted_probability")).alias("predicted_class"))


def tier_from_stored(scores: DataFrame, cuts=DEFAULT_TIER_CUTS) -> DataFrame:
    return scores.select("asset_id", "predicted_probability",
                         risk_tier(F.col("predicted_probability"), cuts).alias("risk_tier"))
