"""Human review feedback: capture, integrity checks, override trends, labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REVIEW_COLUMNS = ["review_id", "asset_id", "reviewer_name", "model_predicted_class",
                  "reviewer_override_class", "override_reason", "reviewed_at"]


def accepted_reviews(reviews: DataFrame, known_ids: DataFrame) -> DataFrame:
    """Reviews whose asset is known, or that name no asset."""
    known = reviews.join(known_ids.select("asset_id").distinct(), "asset_id", "left_semi")
    no_asset = reviews.where(F.col("asset_id").isNull())
    return known.unionByName(no_asset).select(*REVIEW_COLUMNS)


def rejected_reviews(reviews: DataFrame, known_ids: DataFrame) -> DataFrame:
    return (reviews.where(F.col("asset_id").isNotNull())
            .join(known_ids.select("asset_id").distinct(), "asset_id", "left_anti")
            .select(*REVIEW_COLUMNS).withColumn("reason", F.lit("unknown_asset")))


def orphan_references(scores: DataFrame, reviews: DataFrame, known_ids: DataFrame) -> DataFrame:
    """Scores and reviews that name no known asset (NULL review ids allowed)."""
    k = known_ids.select("asset_id").distinct()
    s = (scores.join(k, "asset_id", "left_anti")
         .select(F.lit("fleet_scores").alias("child_table"), "asset_id",
                 F.lit(None).cast("long").alias("review_id")))
    r = (reviews.where(F.col("asset_id").isNotNull()).join(k, "asset_id", "left_anti")
         .select(F.lit("review_feedback").alias("child_table"), "asset_id", "review_id"))
    return s.unionByName(r)


def cascade_scores(scores: DataFrame, known_ids: DataFrame) -> DataFrame:
    """Scores kept after removing those of assets that are no longer curated."""
    return scores.join(known_ids.select("asset_id").distinct(), "asset_id", "left_semi")


def override_trend(reviews: DataFrame) -> DataFrame:
    utc_day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col("reviewed_at")) / F.lit(86400)).cast("int"))
    month = F.trunc(utc_day, "month").alias("month")
    m, o = F.col("model_predicted_class"), F.col("reviewer_override_class")
    comparable = m.isNotNull() & o.isNotNull()
    flip = comparable & (m != o)
    agg = reviews.groupBy(month).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(comparable).alias("comparable"),
        F.count_if(flip).alias("flips"),
        F.count_if(flip & (o == 1)).alias("to_failure"))
    return agg.select("month", F.col("reviews").cast("long"), F.col("comparable").cast("long"),
                      F.col("flips").cast("long"), F.col("to_failure").cast("long"),
                      F.try_divide(F.col("flips").cast("double"),
                                   F.nullif(F.col("comparable"), F.lit(0)).cast("double")).alias("flip_rate"))


def feedback_labels(curated: DataFrame, reviews: DataFrame) -> DataFrame:
    """Latest non-NULL override per asset replaces the observed label.

    One aggregate per asset with ``max_by`` (map-side combined, so an asset
    with thousands of reviews costs one partial row per task)."""
    latest = (reviews.where(F.col("asset_id").isNotNull() & F.col("reviewer_override_class").isNotNull())
              .groupBy("asset_id")
              .agg(F.max_by(F.col("reviewer_override_class"),
                            F.struct("reviewed_at", "review_id")).alias("override_class")))
    j = curated.select("asset_id", "failure_within_30d").join(latest, "asset_id", "left")
    return j.select(
        "asset_id", "failure_within_30d", F.col("override_class").cast("smallint"),
        F.coalesce(F.col("override_class"), F.col("failure_within_30d")).cast("smallint").alias("training_label"),
        F.when(F.col("override_class").isNotNull(), "review").otherwise("observed").alias("label_source"))
