"""Reporting views over curated assets and stored scores.

The overview joins each curated asset to its stored score (left join: unscored
assets stay).  Scores hold one row per asset, so the join never multiplies
rows; Spark (adaptive) chooses broadcast or sort-merge from the runtime size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetpulse.functions.json_fields import json_number
from fleetpulse.functions.numeric import exact_mean
from fleetpulse.operators.common import bounded_broadcast
from fleetpulse.operators.quantiles import global_positions

OVERVIEW_ASSET_COLUMNS = [
    "asset_id", "asset_type", "manufacturer", "region", "depot_location", "route_type",
    "asset_age_years", "utilization_rate_pct", "active_fault_code_count",
    "critical_fault_code_flag", "open_recall_flag", "unscheduled_repair_count_last_12m",
    "days_since_last_maintenance", "downtime_hours_last_12m",
    "total_maintenance_cost_lifetime_usd",
]
OVERVIEW_SCORE_COLUMNS = ["predicted_probability", "predicted_class", "risk_tier",
                          "model_version", "scored_at"]


def asset_risk_overview(curated: DataFrame, scores: DataFrame) -> DataFrame:
    s = scores.select("asset_id", *OVERVIEW_SCORE_COLUMNS)
    return (curated.select(*OVERVIEW_ASSET_COLUMNS, "failure_within_30d")
            .join(s, "asset_id", "left")
            .select(*OVERVIEW_ASSET_COLUMNS, *OVERVIEW_SCORE_COLUMNS,
                    F.col("failure_within_30d").alias("actual_failure_within_30d")))


def risk_tier_summary(overview: DataFrame, mean_name: str = "avg_predicted_probability") -> DataFrame:
    return overview.groupBy("region", "asset_type", "risk_tier").agg(
        F.count(F.lit(1)).alias("asset_count"),
        exact_mean("predicted_probability", 4).cast(T.DecimalType(10, 4)).alias(mean_name))


def executive_summary(overview: DataFrame) -> DataFrame:
    return risk_tier_summary(overview, "avg_risk").orderBy(
        F.col("asset_count").desc(), F.col("region").asc_nulls_last(),
        F.col("asset_type").asc_nulls_last(), F.col("risk_tier").asc_nulls_last())


def classification_quality(df: DataFrame, group_col: str, class_col: str = "predicted_class",
                           actual_col: str = "actual_failure_within_30d",
                           count_name: str = "scored_assets") -> DataFrame:
    """Per group: rows, accuracy, precision and recall (NULL on a zero denominator).

    A NULL actual or class never counts as a match."""
    c, a = F.col(class_col), F.col(actual_col)
    n = F.count(F.lit(1))
    hits = F.count_if(F.coalesce(c == a, F.lit(False)))
    tp = F.count_if(F.coalesce((c == 1) & (a == 1), F.lit(False)))
    pred_pos = F.count_if(F.coalesce(c == 1, F.lit(False)))
    act_pos = F.count_if(F.coalesce(a == 1, F.lit(False)))
    return df.groupBy(group_col).agg(
        n.alias(count_name),
        (hits.cast("double") / n).alias("accuracy"),
        F.try_divide(tp.cast("double"), F.nullif(pred_pos, F.lit(0)).cast("double")).alias("precision"),
        F.try_divide(tp.cast("double"), F.nullif(act_pos, F.lit(0)).cast("double")).alias("recall"))


def model_quality_backtest(overview: DataFrame) -> DataFrame:
    return classification_quality(overview, "model_version")


def drift_monitor(drift_log: DataFrame) -> DataFrame:
    return drift_log.select("feature_name", "baseline_mean", "current_mean", "pct_change",
                            "drift_flag", "checked_at")


def latest_drift(drift_log: DataFrame, n: int = 10) -> DataFrame:
    return drift_monitor(drift_log).orderBy(
        F.col("checked_at").desc_nulls_last(), F.col("feature_name").asc_nulls_last()).limit(n)


def latest_distribution(log: DataFrame, n: int = 10) -> DataFrame:
    return log.orderBy(F.col("logged_at").desc_nulls_last(), F.col("risk_tier").asc_nulls_last(),
                       F.col("log_id").asc()).limit(n)


def score_sample(scores: DataFrame, n: int = 20) -> DataFrame:
    return (scores.select("asset_id", "risk_tier", "predicted_probability", "scored_at")
            .orderBy(F.col("asset_id").asc()).limit(n))


# Action per tier: (action, days until due; None = normal cycle, no due date).
TIER_ACTIONS = {
    "Critical": ("inspect_now", 0),
    "High": ("schedule_7d", 7),
    "Medium": ("schedule_30d", 30),
    "Low": ("standard_cycle", None),
}


def _planned(tier: Column, plan_date) -> tuple[Column, Column]:
    """Action and due date of a risk tier."""
    d = F.lit(plan_date).cast("date")
    action = F.lit(None).cast("string")
    due = F.lit(None).cast("date")
    for name, (act, days) in TIER_ACTIONS.items():
        action = F.when(tier == name, act).otherwise(action)
        if days is not None:
            due = F.when(tier == name, F.date_add(d, days)).otherwise(due)
    return action, due


def maintenance_queue(overview: DataFrame, plan_date) -> DataFrame:
    """Scored assets as a per-depot work queue, riskiest first.

    The rank within a depot is computed without a per-depot window (a busy
    depot would otherwise sort in one task): rows get global positions in
    (depot, probability desc, id) order over range partitions, and each depot's
    first position (one row per depot) is subtracted.
    """
    tier = F.col("risk_tier")
    action, due = _planned(tier, plan_date)
    scored = (overview.where(tier.isNotNull())
              .select("asset_id", "depot_location", "risk_tier", "predicted_probability",
                      action.alias("action"), due.alias("due_date")))
    order = [F.col("depot_location").asc_nulls_first(),
             F.col("predicted_probability").desc_nulls_last(), F.col("asset_id").asc()]
    positioned = global_positions(scored, order)
    starts = bounded_broadcast(positioned.groupBy("depot_location")
                               .agg(F.min("_pos").alias("_start"))
                               .withColumnRenamed("depot_location", "_depot"))
    joined = positioned.join(starts, positioned["depot_location"].eqNullSafe(starts["_depot"]), "left")
    return joined.select("asset_id", "depot_location", "risk_tier", "predicted_probability",
                         "action", "due_date",
                         (F.col("_pos") - F.col("_start") + 1).cast("int").alias("queue_position"))


def plan_outcomes(curated: DataFrame, scores: DataFrame, plan_date) -> DataFrame:
    """Per risk tier of the queue planned on ``plan_date``: failures that came after the
    action was due, and those that came before or without one.

    ``curated`` has the outcomes of the snapshot taken on that date."""
    queue = curated.join(scores.where(F.col("risk_tier").isNotNull()).select("asset_id", "risk_tier"), "asset_id")
    _, due = _planned(F.col("risk_tier"), plan_date)
    days = F.col("days_to_next_failure_or_censor").cast("int")
    failed_on = F.date_add(F.lit(plan_date).cast("date"), days)
    failed = F.col("failure_within_30d") == 1
    in_time = F.coalesce(failed_on > due, F.lit(False))
    return queue.groupBy("risk_tier").agg(
        F.count(F.lit(1)).alias("assets"),
        F.count_if(F.col("failure_within_30d").isNull()).alias("unknown_outcomes"),
        F.count_if(failed).alias("failures"),
        F.count_if(failed & in_time).alias("failures_in_time"),
        F.count_if(failed & days.isNotNull() & ~in_time).alias("failures_too_late"),
        F.count_if(failed & days.isNull()).alias("failures_undated"))


def critical_alerts(overview: DataFrame, model_cards: DataFrame) -> DataFrame:
    elevated = (model_cards.where(F.col("risk_classification") == "Elevated")
                .select(F.col("model_version").alias("_mv")).distinct()
                .withColumn("needs_human_review", F.lit(True)))
    crit = overview.where(F.col("risk_tier") == "Critical")
    return (crit.join(elevated, crit["model_version"] == elevated["_mv"], "left")
            .select("asset_id", "depot_location", "model_version", "predicted_probability",
                    F.coalesce(F.col("needs_human_review"), F.lit(False)).alias("needs_human_review")))


def tier_calibration(overview: DataFrame) -> DataFrame:
    rows = overview.where(F.col("risk_tier").isNotNull() & F.col("predicted_probability").isNotNull()
                          & F.col("actual_failure_within_30d").isNotNull())
    out = rows.groupBy("risk_tier").agg(
        F.count(F.lit(1)).alias("assets"),
        F.avg(F.col("predicted_probability").cast("double")).alias("mean_probability"),
        F.avg(F.when(F.col("actual_failure_within_30d") == 1, 1.0).otherwise(0.0)).alias("observed_rate"))
    return out.withColumn("gap", F.col("observed_rate") - F.col("mean_probability"))


def recall_threshold(overview: DataFrame, target: float = 0.85) -> DataFrame:
    """Per model version, the highest stored probability cut that reaches the recall target.

    Rows are reduced to one row per (version, probability) with counts; a
    running sum over that reduced table (ordered by probability, descending)
    gives positives and rows at or above each cut.
    """
    rows = overview.where(F.col("predicted_probability").isNotNull()
                          & F.col("actual_failure_within_30d").isNotNull())
    per_p = rows.groupBy("model_version", "predicted_probability").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(F.col("actual_failure_within_30d") == 1).alias("_pos"))
    w_all = Window.partitionBy("model_version")
    w_run = w_all.orderBy(F.col("predicted_probability").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    cum = (per_p.withColumn("positives", F.sum("_pos").over(w_all))
           .withColumn("_cum_pos", F.sum("_pos").over(w_run))
           .withColumn("_cum_rows", F.sum("_rows").over(w_run)))
    reaching = cum.where((F.col("positives") > 0)
                         & (F.col("_cum_pos") >= F.lit(target) * F.col("positives")))
    best = reaching.groupBy("model_version").agg(
        F.max_by(F.struct("predicted_probability", "_cum_pos", "_cum_rows", "positives"),
                 F.col("predicted_probability")).alias("_b"))
    versions = cum.groupBy("model_version").agg(F.max("positives").alias("positives"))
    out = versions.join(best, "model_version", "left")
    return out.select(
        "model_version",
        F.col("positives").cast("long").alias("positives"),
        F.col("_b.predicted_probability").cast(T.DecimalType(6, 5)).alias("threshold"),
        (F.col("_b._cum_pos").cast("double") / F.col("positives")).alias("recall_at_threshold"),
        F.col("_b._cum_rows").cast("long").alias("flagged_rows"))


def model_overview(model_cards: DataFrame, project: str = "fleet_failure_30d") -> DataFrame:
    pm = F.col("performance_metrics")
    return (model_cards.where(F.col("project_name") == project)
            .select("model_id", "model_version", "algorithm", "trained_at",
                    json_number(pm, "auc").alias("auc"),
                    json_number(pm, "accuracy").alias("accuracy"),
                    json_number(pm, "precision").alias("precision"),
                    json_number(pm, "recall").alias("recall")))


def release_gate(model_cards: DataFrame, min_recall: float = 0.85) -> DataFrame:
    recall = json_number(F.col("performance_metrics"), "recall")
    approved = F.coalesce(F.length(F.trim(F.col("approved_by"))) > 0, F.lit(False))
    return (model_cards.select(
        "model_id", "model_version", recall.alias("recall"), approved.alias("approved"))
        .withColumn("meets_recall", F.coalesce(F.col("recall") >= F.lit(min_recall), F.lit(False)))
        .withColumn("releasable", F.col("meets_recall") & F.col("approved"))
        .select("model_id", "model_version", "recall", "meets_recall", "approved", "releasable"))
