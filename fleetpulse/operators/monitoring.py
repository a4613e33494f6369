"""Monitoring: feature baselines, drift checks, score distribution and profiles.

All feature means are computed in one aggregate over the feature table (one
scan regardless of how many features are monitored), unpivoted to one row per
feature and joined to the baseline.  Means are taken in decimal and rounded to
12 places; the percentage change is computed exactly from them and rounded once,
to 2 places, before the threshold comparison.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetpulse.functions.numeric import exact_mean, with_exact_ratio
from fleetpulse.operators.common import bounded_broadcast

MEAN_TYPE = T.DecimalType(24, 12)
BASELINE_FEATURES = ["active_fault_code_count", "days_since_last_maintenance"]
PROFILE_FEATURES = ["active_fault_code_count", "days_since_last_maintenance",
                    "unscheduled_repair_count_last_12m", "brake_wear_pct", "vibration_index"]


def _scale_of(df: DataFrame, col: str) -> int:
    """Decimal places that count in a column; 12, those of a mean, for floating point."""
    t = df.schema[col].dataType
    if isinstance(t, (T.DoubleType, T.FloatType)):
        return MEAN_TYPE.scale
    return t.scale if isinstance(t, T.DecimalType) else 0


def baseline_names(baseline: DataFrame) -> list[str]:
    """Feature names of a baseline table (a few rows)."""
    return [r["feature_name"] for r in baseline.select("feature_name").distinct().collect()
            if r["feature_name"] is not None]


def feature_means(features: DataFrame, names: list[str], group_cols: list[str] | None = None,
                  all_groups: DataFrame | None = None) -> DataFrame:
    """(group..., feature_name, current_mean) for each name; NULL for names
    that are not numeric columns of ``features``.  ``all_groups`` lists groups to keep
    even when ``features`` has no rows for them.

    Means are exact: one aggregate takes each feature's decimal sum and count,
    and the quotient is rounded half away from zero to 12 places with integer
    arithmetic (Spark's decimal ``avg`` keeps fewer places)."""
    group_cols = group_cols or []
    present = [n for n in names if n in features.columns and isinstance(features.schema[n].dataType, T.NumericType)]
    aggs = []
    for i, n in enumerate(present):
        scale = _scale_of(features, n)
        aggs.append(F.sum(F.col(n).cast(T.DecimalType(38, scale))).alias(f"s_{i}"))
        aggs.append(F.count(n).cast("long").alias(f"c_{i}"))
    if group_cols:
        wide = features.groupBy(*group_cols).agg(*aggs) if aggs else \
            features.select(*group_cols).distinct()
        if all_groups is not None:
            wide = all_groups.select(*group_cols).distinct().join(wide, group_cols, "left")
    else:
        wide = features.agg(*aggs) if aggs else features.sparkSession.range(1).drop("id")
    for i, n in enumerate(present):
        wide = with_exact_ratio(wide, f"m_{i}", f"s_{i}", f"c_{i}", 12, _scale_of(features, n), 0, 24)
    entries = []
    for n in names:
        value = F.col(f"m_{present.index(n)}") if n in present else F.lit(None).cast(MEAN_TYPE)
        entries.append(F.struct(F.lit(n).alias("feature_name"), value.cast(MEAN_TYPE).alias("current_mean")))
    return wide.select(*group_cols, F.inline(F.array(*entries)))


def refresh_baseline(features: DataFrame, baseline: DataFrame,
                     names: list[str] = BASELINE_FEATURES) -> DataFrame:
    """Upsert new means for ``names``; other baseline rows are kept unchanged."""
    new = feature_means(features, names).select(
        "feature_name", F.col("current_mean").alias("baseline_mean"))
    kept = baseline.join(new.select("feature_name"), "feature_name", "left_anti")
    return kept.select("feature_name", F.col("baseline_mean").cast(MEAN_TYPE)).unionByName(new)


def drift_rows(means: DataFrame, baseline: DataFrame, threshold: float = 15.0) -> DataFrame:
    """Join current means to baselines and compute change and flag.

    ``means`` has ``feature_name`` and ``current_mean`` (plus any group columns)."""
    b = baseline.select("feature_name", F.col("baseline_mean").cast(MEAN_TYPE).alias("baseline_mean"))
    j = b.join(means, "feature_name", "left")
    base = F.col("baseline_mean").cast(T.DecimalType(38, 12))
    cur = F.col("current_mean").cast(T.DecimalType(38, 12))
    unit = F.lit(10 ** MEAN_TYPE.scale).cast(T.DecimalType(13, 0))
    whole = T.DecimalType(30, 0)
    j = j.withColumns({"_shift": ((cur - base).cast(MEAN_TYPE) * unit).cast(whole) * F.lit(100),
                       "_base": (base.cast(MEAN_TYPE) * unit).cast(whole)})
    j = with_exact_ratio(j, "pct_change", "_shift", "_base", 2, 0, 0, 26).drop("_shift", "_base")
    pct = F.col("pct_change").cast(MEAN_TYPE)
    return j.withColumn("pct_change", pct).withColumn("drift_flag", F.abs(pct) > F.lit(threshold))


def check_drift(features: DataFrame, baseline: DataFrame, checked_at,
                threshold: float = 15.0) -> DataFrame:
    means = feature_means(features, baseline_names(baseline))
    out = drift_rows(means, baseline, threshold)
    return out.select("feature_name", "baseline_mean", "current_mean", "pct_change", "drift_flag",
                      F.lit(checked_at).cast("timestamp").alias("checked_at"))


def prediction_distribution(scores: DataFrame, logged_at) -> DataFrame:
    return scores.groupBy("risk_tier").agg(
        F.count(F.lit(1)).alias("asset_count"),
        exact_mean("predicted_probability", 5).cast(T.DecimalType(6, 5)).alias("avg_probability"),
    ).withColumn("logged_at", F.lit(logged_at).cast("timestamp"))


def retrain_decision(drift_log: DataFrame) -> DataFrame:
    """Retrain when any feature's latest check (by time, then id) is flagged."""
    per_feature = drift_log.groupBy("feature_name").agg(
        F.max_by(F.col("drift_flag"), F.struct("checked_at", "check_id")).alias("_flag"),
        F.max("checked_at").alias("_last"))
    named = F.col("feature_name").isNotNull()
    out = per_feature.agg(
        F.count_if(named).cast("long").alias("features_checked"),
        F.count_if(named & F.coalesce(F.col("_flag"), F.lit(False))).cast("long").alias("features_drifted"),
        F.max("_last").alias("latest_check_at"))
    return out.select("features_checked", "features_drifted",
                      (F.col("features_drifted") > 0).alias("retrain"), "latest_check_at")


def approx_profiles(raw: DataFrame, names: list[str] = PROFILE_FEATURES,
                    accuracy: int = 10000) -> DataFrame:
    """Approximate deciles and median per (snapshot_date, feature).

    ``percentile_approx`` keeps a bounded sketch per group, so the shuffle
    carries sketches, not rows; relative rank error is 1/accuracy."""
    cells = F.array(*[F.struct(F.lit(n).alias("feature_name"), F.col(n).cast("double").alias("v"))
                      for n in names])
    long_form = raw.select("snapshot_date", F.inline(cells))
    pct = F.percentile_approx("v", [0.1, 0.5, 0.9], accuracy)
    return (long_form.groupBy("snapshot_date", "feature_name").agg(pct.alias("_q"))
            .select("snapshot_date", "feature_name",
                    F.col("_q")[0].alias("q10"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q90")))


def _utc_midnight_micros(date_col):
    """Microseconds since the epoch at midnight UTC of a date (session-zone free)."""
    return F.unix_date(date_col).cast("long") * F.lit(86400 * 1_000_000)


def late_arrivals(raw: DataFrame) -> DataFrame:
    """Per snapshot date: rows, rows at least 7 days late, rows loaded on or after
    the next snapshot date, and the largest delay in whole days.  Times are
    compared as UTC epoch microseconds, so the session time zone does not matter."""
    dates = raw.select("snapshot_date").distinct()
    w = Window.orderBy("snapshot_date")
    next_dates = dates.withColumn("_next", F.lead("snapshot_date").over(w))
    loaded = F.unix_micros(F.col("loaded_at"))
    delay = loaded - _utc_midnight_micros(F.col("snapshot_date"))
    per = raw.join(bounded_broadcast(next_dates), "snapshot_date", "left").groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(delay >= F.lit(7 * 86400 * 1_000_000)).alias("late_rows"),
        F.count_if(F.col("_next").isNotNull() & (loaded >= _utc_midnight_micros(F.col("_next"))))
        .alias("very_late_rows"),
        F.max(delay).alias("_max_delay"))
    days = F.floor(F.col("_max_delay") / F.lit(86400 * 1_000_000)).cast("int")
    return per.select("snapshot_date", F.col("rows").cast("long"), F.col("late_rows").cast("long"),
                      F.col("very_late_rows").cast("long"), days.alias("max_delay_days"))
