"""Named jobs: one function per query, each taking ``(spark, data_dir, ...)``.

``data_dir`` is a folder holding the pipeline's tables as Parquet
(``fleet_snapshot``, ``asset_type_dim``, ``quarantine_log``, ``fleet_scores``,
``review_feedback``, ``feature_baseline``, ``drift_log``, ``model_cards``,
``distribution_log``, ``extract_lines``).  Jobs that write (quarantine appends,
curated partitions, score versions, models, logs) write into a workspace
folder - by default a fresh one under the session's shared checkpoint folder -
seeded by the tables in ``data_dir``, which are never modified.

Defaults follow the monthly run: snapshot 2026-09-01, run time
2027-01-02T00:00:00Z.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import json
import time
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.operators import curate as cur
from fleetpulse.operators import demand
from fleetpulse.operators import features as feat
from fleetpulse.operators import history
from fleetpulse.operators import monitoring as mon
from fleetpulse.operators import partners
from fleetpulse.operators import quality as dq
from fleetpulse.operators import reports as rep
from fleetpulse.operators import reviews as rev
from fleetpulse.operators import scoring as sc
from fleetpulse.functions.hashing import md5_hash32, row_fingerprint as _fingerprint, seeded_uniform, split_from_hash
from fleetpulse.ml import explain
from fleetpulse.ml import matrix as mx
from fleetpulse.ml import staged, tree_paths
from fleetpulse.ml import training as tr
from fleetpulse.ml.registry import register_model, stored_model
from fleetpulse.operators.common import cut_lineage, side_by_side
from fleetpulse.schemas import SNAPSHOT_COLUMNS, SNAPSHOT_NAMES
from fleetpulse.sources import extract
from fleetpulse.plans import catalog, drift, late_rows, refresh
from fleetpulse.sources.sinks import AppendLog, folder_stamp, path_exists
from fleetpulse.sources.tables import Tables, table_path
from fleetpulse.warehouse import Warehouse

DEFAULT_SNAPSHOT = "2026-09-01"
DEFAULT_RUN_TIME = "2027-01-02T00:00:00Z"
DEFAULT_RECENT_TIME = "2026-07-03T01:00:00Z"


def _date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def _ts(value) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)
    return dt.datetime.fromisoformat(str(value).replace("Z", "+00:00"))


# ---------------------------------------------------------------------------
# Quality rules
# ---------------------------------------------------------------------------

def dq_missing_asset_type(spark: SparkSession, data_dir: str, snapshot_date=DEFAULT_SNAPSHOT) -> DataFrame:
    """Completeness: raw rows of the snapshot with NULL asset_type."""
    return dq.missing_type_violations(Tables(spark, data_dir).snapshot_rows(_date(snapshot_date)))


def dq_invalid_utilization(spark: SparkSession, data_dir: str, snapshot_date=DEFAULT_SNAPSHOT) -> DataFrame:
    """Validity: utilisation outside 0-100 (NULL, 0 and 100 pass)."""
    return dq.invalid_utilization_violations(Tables(spark, data_dir).snapshot_rows(_date(snapshot_date)))


def dq_duplicate_asset_id(spark: SparkSession, data_dir: str, snapshot_date=DEFAULT_SNAPSHOT) -> DataFrame:
    """Uniqueness: one row per id repeated within the snapshot."""
    return dq.duplicate_id_violations(Tables(spark, data_dir).snapshot_rows(_date(snapshot_date)))


def dq_unknown_asset_type(spark: SparkSession, data_dir: str, snapshot_date=DEFAULT_SNAPSHOT) -> DataFrame:
    """Referential: asset_type not exactly in the asset-type dimension."""
    t = Tables(spark, data_dir)
    return dq.unknown_type_violations(t.snapshot_rows(_date(snapshot_date)), t.asset_type_dim())


def dq_recent_summary(spark: SparkSession, data_dir: str, now=DEFAULT_RECENT_TIME,
                      lookback_seconds: int = 3600) -> DataFrame:
    """Quarantine entries per rule logged in (now - lookback, now]."""
    return dq.recent_rule_counts(Tables(spark, data_dir).quarantine_log(), _ts(now), lookback_seconds)


def dq_percent_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """0-100 rule on all five percentage columns of every raw row, one scan."""
    return dq.percent_range_violations(Tables(spark, data_dir).fleet_snapshot())


def data_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time quarantine count and last time seen per rule."""
    return dq.quarantine_summary(Tables(spark, data_dir).quarantine_log())


def quality_scorecard_by_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot date: raw rows, rule hits and clean rows on that date alone."""
    t = Tables(spark, data_dir)
    return dq.scorecard_by_snapshot(t.fleet_snapshot(), t.asset_type_dim())


def key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot date: repeated ids, NULL ids and NULL types."""
    return dq.key_check(Tables(spark, data_dir).fleet_snapshot())


def run_quality_checks(spark: SparkSession, data_dir: str, snapshot_date=DEFAULT_SNAPSHOT,
                       run_time=DEFAULT_RUN_TIME, warehouse: Warehouse | None = None) -> DataFrame:
    """Run the four rules on one snapshot, append violations to the quarantine
    log (a retry with the same run time replaces its rows), and return the
    log's counts per rule for the hour before the run time."""
    wh = warehouse or Warehouse.create(spark, data_dir)
    t = Tables(spark, data_dir)
    now = _ts(run_time)
    found = dq.quality_violations(t.snapshot_rows(_date(snapshot_date)), t.asset_type_dim())
    log = wh.quarantine_log()
    log.append(found.withColumn("quarantined_at", F.lit(now).cast("timestamp")), now.isoformat())
    return dq.recent_rule_counts(log.read(), now, include_now=False)


# ---------------------------------------------------------------------------
# Curation and raw-row maintenance
# ---------------------------------------------------------------------------

def curated_snapshot(spark: SparkSession, data_dir: str, snapshot_date=DEFAULT_SNAPSHOT,
                     columns: list[str] | None = None) -> DataFrame:
    """Validated rows of one snapshot against the quarantine history (no
    writes), limited to ``columns`` when given."""
    t = Tables(spark, data_dir)
    return cur.curated_rows(t.snapshot_rows(_date(snapshot_date)), t.asset_type_dim(), t.quarantine_log(),
                            columns)


def curate_snapshot(spark: SparkSession, data_dir: str, snapshot_date=DEFAULT_SNAPSHOT,
                    run_time=DEFAULT_RUN_TIME, warehouse: Warehouse | None = None) -> DataFrame:
    """Run the quality checks (appending to the quarantine log), then publish
    the snapshot's rows whose id was never quarantined into the curated table,
    replacing only that date's partition."""
    wh = warehouse or Warehouse.create(spark, data_dir)
    t = Tables(spark, data_dir)
    run_quality_checks(spark, data_dir, snapshot_date, run_time, wh)
    rows = cur.curated_rows(t.snapshot_rows(_date(snapshot_date)), t.asset_type_dim(),
                            wh.quarantine_log().read())
    curated = wh.curated()
    curated.write(rows, {"snapshot_date": _date(snapshot_date)})
    return curated.read().where(F.col("snapshot_date") == F.lit(_date(snapshot_date)))


def raw_dedup_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current version per (asset_id, snapshot_date): re-sent copies once,
    superseded corrections dropped, late arrivals included."""
    return cur.dedup_latest(Tables(spark, data_dir).fleet_snapshot())


def row_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """SHA-256 audit fingerprint of each raw row's full content."""
    types = dict(SNAPSHOT_COLUMNS)
    return Tables(spark, data_dir).fleet_snapshot().select(
        "asset_id", "snapshot_date", "loaded_at",
        _fingerprint(SNAPSHOT_NAMES, types).alias("row_fingerprint"))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot date: rows, late rows, rows loaded after the next snapshot, max delay."""
    return mon.late_arrivals(Tables(spark, data_dir).fleet_snapshot())


def reprocess_late_snapshots(spark: SparkSession, data_dir: str, processed_until="2026-10-15T00:00:00Z",
                             run_time=DEFAULT_RUN_TIME, warehouse: Warehouse | None = None) -> DataFrame:
    """Rebuild the curated rows and features of the snapshots that received rows
    after they were processed; report the assets each rebuild adds or removes."""
    wh = warehouse or Warehouse.create(spark, data_dir)
    t = Tables(spark, data_dir)
    return late_rows.reprocess(wh, t.fleet_snapshot(), t.asset_type_dim(), t.quarantine_log(),
                               _ts(processed_until), _ts(run_time))


# Standard asset-type → class pairs seeded into the dimension.
SEED_ASSET_TYPES = [
    ("Tractor", "Motorized-Road"),
    ("Delivery Van", "Motorized-Road"),
    ("Yard Truck", "Motorized-Road"),
    ("Trailer", "Non-Motorized"),
    ("Forklift", "Material-Handling"),
    ("Conveyor/Sorter", "Material-Handling"),
]


def dimension_seed(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Insert the standard type → class pairs whose type is absent; existing
    rows stay unchanged.  The dimension is written only when rows were added."""
    wh = warehouse or Warehouse.create(spark, data_dir)
    table = wh.asset_type_dim()
    existing = table.read()
    seeds = spark.createDataFrame(SEED_ASSET_TYPES, "asset_type string, asset_class string")
    added = seeds.join(existing.select("asset_type"), "asset_type", "left_anti")
    if added.limit(1).count() > 0:
        table.write(existing.unionByName(added))
    return table.read()


# ---------------------------------------------------------------------------
# Features and splits
# ---------------------------------------------------------------------------

def asset_class_enrichment(spark: SparkSession, data_dir: str, snapshot_date=DEFAULT_SNAPSHOT) -> DataFrame:
    """Each curated asset with the class of its exact asset type."""
    t = Tables(spark, data_dir)
    c = curated_snapshot(spark, data_dir, snapshot_date, ["asset_id", "asset_type"])
    return feat.enrich_asset_class(c, t.asset_type_dim()) \
        .select("asset_id", "asset_type", "asset_class")


def flag_encoding(spark: SparkSession, data_dir: str, snapshot_date=DEFAULT_SNAPSHOT) -> DataFrame:
    """Recall and critical-fault flags as 0/1 integers (exactly 'Y' is 1)."""
    c = curated_snapshot(spark, data_dir, snapshot_date,
                         ["asset_id", "open_recall_flag", "critical_fault_code_flag"])
    return feat.encode_flags(c).select("asset_id", "open_recall_flag_num", "critical_fault_flag_num")


def _ratio_job(spark, data_dir, snapshot_date, name):
    num, den = next((r[1], r[3]) for r in feat.RATIO_FEATURES if r[0] == name)
    c = curated_snapshot(spark, data_dir, snapshot_date, ["asset_id", num, den])
    return feat.add_ratios(c, [name]).select("asset_id", name)


def unscheduled_repair_ratio(spark: SparkSession, data_dir: str, snapshot_date=DEFAULT_SNAPSHOT) -> DataFrame:
    """Unscheduled repairs (12 months) per lifetime maintenance event, exact to 3 places."""
    return _ratio_job(spark, data_dir, snapshot_date, "unscheduled_repair_ratio")


def repair_cost_ratio(spark: SparkSession, data_dir: str, snapshot_date=DEFAULT_SNAPSHOT) -> DataFrame:
    """Average 12-month repair cost per purchase cost, exact to 4 places."""
    return _ratio_job(spark, data_dir, snapshot_date, "repair_cost_to_asset_value_ratio")


def downtime_per_trip(spark: SparkSession, data_dir: str, snapshot_date=DEFAULT_SNAPSHOT) -> DataFrame:
    """Downtime hours (12 months) per trip (90 days), exact to 3 places."""
    return _ratio_job(spark, data_dir, snapshot_date, "downtime_per_trip")


def fault_codes_per_age_year(spark: SparkSession, data_dir: str, snapshot_date=DEFAULT_SNAPSHOT) -> DataFrame:
    """Active fault codes per year of age, exact to 3 places."""
    return _ratio_job(spark, data_dir, snapshot_date, "fault_codes_per_age_year")


def fault_code_zscore(spark: SparkSession, data_dir: str, snapshot_date=DEFAULT_SNAPSHOT) -> DataFrame:
    """Fault-code count standardised within asset type (sample deviation)."""
    c = curated_snapshot(spark, data_dir, snapshot_date,
                         ["asset_id", "asset_type", "snapshot_date", "active_fault_code_count"])
    z = feat.cohort_zscore(c,
                           "active_fault_code_count", ["snapshot_date", "asset_type"],
                           "fault_codes_z_within_type")
    return z.select("asset_id", "asset_type", "fault_codes_z_within_type")


def maintenance_recency_quintile(spark: SparkSession, data_dir: str, snapshot_date=DEFAULT_SNAPSHOT) -> DataFrame:
    """Exact quintile of days since maintenance (1 = longest), ties by id."""
    c = curated_snapshot(spark, data_dir, snapshot_date,
                         ["asset_id", "snapshot_date", "days_since_last_maintenance"])
    return feat.recency_quintile(c, exact=True).select(
        "asset_id", "days_since_last_maintenance", "maintenance_recency_quintile")


def approx_recency_quintile(spark: SparkSession, data_dir: str, snapshot_date=DEFAULT_SNAPSHOT) -> DataFrame:
    """Recency quintile from sampled bucket edges: map-only, bounded rank error."""
    c = curated_snapshot(spark, data_dir, snapshot_date, ["asset_id", "days_since_last_maintenance"])
    return feat.recency_quintile(cut_lineage(c), exact=False).select(
        "asset_id", "days_since_last_maintenance", "maintenance_recency_quintile")


def feature_table(spark: SparkSession, data_dir: str, snapshot_date=DEFAULT_SNAPSHOT,
                  needed: set[str] | None = None) -> DataFrame:
    """The feature table for one snapshot (no writes); curated rows are
    checkpointed once since the features reuse them several times.  ``needed``
    limits the derived columns computed and the stored columns read."""
    t = Tables(spark, data_dir)
    c = curated_snapshot(spark, data_dir, snapshot_date, feat.stored_columns(needed))
    if needed is None or needed & {"fault_codes_z_within_type", "maintenance_recency_quintile"}:
        c = cut_lineage(c)
    return feat.build_features(c, t.asset_type_dim(), needed=needed)


def build_feature_table(spark: SparkSession, data_dir: str, snapshot_date=DEFAULT_SNAPSHOT,
                        version: str = "v1", warehouse: Warehouse | None = None) -> DataFrame:
    """Build and publish feature table ``version`` (replacing only that version),
    failing when asset_id repeats or is NULL; column descriptions are recorded."""
    wh = warehouse or Warehouse.create(spark, data_dir)
    features = feature_table(spark, data_dir, snapshot_date)
    return wh.publish_features(features, version)


def asset_history_features(spark: SparkSession, data_dir: str, version: str = "history_v1",
                           warehouse: Warehouse | None = None) -> DataFrame:
    """Each curated row with its asset's own past (changes, averages, failures known by then),
    published as a feature table version of its own."""
    wh = warehouse or Warehouse.create(spark, data_dir)
    t = Tables(spark, data_dir)
    curated = cur.curated_rows(t.fleet_snapshot(), t.asset_type_dim(), t.quarantine_log(), history.HISTORY_INPUTS)
    return wh.publish_features(history.asset_history(curated), version, history.HISTORY_DESCRIPTIONS)


def hash_split_signed(spark: SparkSession, data_dir: str) -> DataFrame:
    """md5-hash split with signed remainder (every negative hash is train)."""
    return _hash_split(spark, data_dir, "signed")


def hash_split_uniform(spark: SparkSession, data_dir: str) -> DataFrame:
    """md5-hash split with a non-negative remainder: 70/15/15."""
    return _hash_split(spark, data_dir, "uniform")


def _hash_split(spark, data_dir, mode):
    ids = (Tables(spark, data_dir).fleet_snapshot().where(F.col("asset_id").isNotNull())
           .select("asset_id").distinct())
    h = md5_hash32(F.col("asset_id"))
    return ids.select("asset_id", h.alias("hash32"), split_from_hash(h, mode).alias("data_split"))


def temporal_split(spark: SparkSession, data_dir: str, cut_a="2026-10-01", cut_b="2026-11-01",
                   label_days: int = 30) -> DataFrame:
    """Split (asset, snapshot) rows by date; rows whose label window crosses the
    next cut are marked 'gap'."""
    a, b = F.lit(_date(cut_a)), F.lit(_date(cut_b))
    rows = (Tables(spark, data_dir).fleet_snapshot().where(F.col("asset_id").isNotNull())
            .select("asset_id", "snapshot_date").distinct())
    d = F.col("snapshot_date")
    horizon = F.date_add(d, label_days)
    split = (F.when(d < a, F.when(horizon > a, "gap").otherwise("train"))
             .when(d < b, F.when(horizon > b, "gap").otherwise("validation"))
             .otherwise("test"))
    return rows.select("asset_id", "snapshot_date", split.alias("data_split"))


# ---------------------------------------------------------------------------
# Scores and reports
# ---------------------------------------------------------------------------

def _overview(spark, data_dir, snapshot_date) -> DataFrame:
    cols = rep.OVERVIEW_ASSET_COLUMNS + ["failure_within_30d"]
    return rep.asset_risk_overview(curated_snapshot(spark, data_dir, snapshot_date, cols),
                                   Tables(spark, data_dir).fleet_scores())


def asset_risk_overview(spark: SparkSession, data_dir: str, snapshot_date=DEFAULT_SNAPSHOT) -> DataFrame:
    """Curated assets with their current score, tier and actual outcome."""
    return _overview(spark, data_dir, snapshot_date)


def risk_tier_summary(spark: SparkSession, data_dir: str, snapshot_date=DEFAULT_SNAPSHOT) -> DataFrame:
    """Assets and mean probability by region, type and tier (NULL tier = unscored)."""
    return rep.risk_tier_summary(_overview(spark, data_dir, snapshot_date))


def executive_summary(spark: SparkSession, data_dir: str, snapshot_date=DEFAULT_SNAPSHOT) -> DataFrame:
    """risk_tier_summary with the mean named avg_risk, largest groups first."""
    return rep.executive_summary(_overview(spark, data_dir, snapshot_date))


def model_quality_backtest(spark: SparkSession, data_dir: str, snapshot_date=DEFAULT_SNAPSHOT) -> DataFrame:
    """Per model version: accuracy, precision and recall of stored classes."""
    return rep.model_quality_backtest(_overview(spark, data_dir, snapshot_date))


def maintenance_queue(spark: SparkSession, data_dir: str, snapshot_date=DEFAULT_SNAPSHOT,
                      plan_date=None) -> DataFrame:
    """Per-depot work queue with action, due date and position."""
    return rep.maintenance_queue(_overview(spark, data_dir, snapshot_date),
                                 _date(plan_date or snapshot_date))


def maintenance_plan_backtest(spark: SparkSession, data_dir: str, snapshot_date=DEFAULT_SNAPSHOT) -> DataFrame:
    """Whether the work queue acts in time: failures before and after each tier's due date."""
    outcomes = curated_snapshot(spark, data_dir, snapshot_date,
                                ["asset_id", "failure_within_30d", "days_to_next_failure_or_censor"])
    return rep.plan_outcomes(outcomes, Tables(spark, data_dir).fleet_scores(), _date(snapshot_date))


def critical_alerts(spark: SparkSession, data_dir: str, snapshot_date=DEFAULT_SNAPSHOT) -> DataFrame:
    """Critical assets; those scored by an Elevated-risk model need human review."""
    return rep.critical_alerts(_overview(spark, data_dir, snapshot_date),
                               Tables(spark, data_dir).model_cards())


def tier_calibration(spark: SparkSession, data_dir: str, snapshot_date=DEFAULT_SNAPSHOT) -> DataFrame:
    """Mean stored probability against observed failure rate per tier."""
    return rep.tier_calibration(_overview(spark, data_dir, snapshot_date))


def recall_threshold(spark: SparkSession, data_dir: str, snapshot_date=DEFAULT_SNAPSHOT,
                     target: float = 0.85) -> DataFrame:
    """Highest probability cut reaching the recall target, per model version."""
    return rep.recall_threshold(_overview(spark, data_dir, snapshot_date), target)


def score_sample(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first n stored scores by asset id."""
    return rep.score_sample(Tables(spark, data_dir).fleet_scores(), n)


def predicted_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """0/1 class of each stored probability (half to even: 0.5 gives 0)."""
    return sc.class_from_stored(Tables(spark, data_dir).fleet_scores())


def risk_tier(spark: SparkSession, data_dir: str, cuts=(0.60, 0.35, 0.15)) -> DataFrame:
    """Action tier of each stored probability with adjustable cuts."""
    return sc.tier_from_stored(Tables(spark, data_dir).fleet_scores(), tuple(cuts))


def standin_scores(spark: SparkSession, data_dir: str, snapshot_date=DEFAULT_SNAPSHOT,
                   run_time=DEFAULT_RUN_TIME, version: str = "fixed_v0") -> DataFrame:
    """A rule-based score run over C(S), used when no trained model is involved."""
    c = curated_snapshot(spark, data_dir, snapshot_date,
                         ["asset_id", "active_fault_code_count", "unscheduled_repair_count_last_12m"])
    return sc.assign_scores(sc.standin_probability(c), "_p", version, _ts(run_time))


def score_upsert(spark: SparkSession, data_dir: str, snapshot_date=DEFAULT_SNAPSHOT,
                 run_time=DEFAULT_RUN_TIME, warehouse: Warehouse | None = None) -> DataFrame:
    """Merge a scoring run into the stored scores as a new table version."""
    wh = warehouse or Warehouse.create(spark, data_dir)
    new = cut_lineage(standin_scores(spark, data_dir, snapshot_date, run_time))
    sc.assert_unique_keys(new)
    scores = wh.scores()
    return scores.write(sc.upsert_scores(scores.read(), new))


def tier_migration(spark: SparkSession, data_dir: str, snapshot_date=DEFAULT_SNAPSHOT,
                   run_time=DEFAULT_RUN_TIME) -> DataFrame:
    """(old tier, new tier) counts when a scoring run is merged into stored scores."""
    old = Tables(spark, data_dir).fleet_scores()
    new = cut_lineage(standin_scores(spark, data_dir, snapshot_date, run_time))
    merged = sc.upsert_scores(old, new)
    return sc.tier_migration(old, merged)


def stale_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored scores whose asset is not curated in the latest snapshot."""
    t = Tables(spark, data_dir)
    raw = t.fleet_snapshot()
    latest = raw.agg(F.max("snapshot_date")).first()[0]
    return sc.stale_scores(t.fleet_scores(), curated_snapshot(spark, data_dir, latest, ["asset_id"]), raw)


# ---------------------------------------------------------------------------
# Monitoring
# ---------------------------------------------------------------------------

def drift_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """The drift log without its internal id."""
    return rep.drift_monitor(Tables(spark, data_dir).drift_log())


def latest_drift(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The n most recent drift checks."""
    return rep.latest_drift(Tables(spark, data_dir).drift_log(), n)


def latest_distribution(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The n most recent prediction-distribution log rows."""
    return rep.latest_distribution(Tables(spark, data_dir).distribution_log(), n)


def retrain_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain when any feature's latest drift check is flagged."""
    return mon.retrain_decision(Tables(spark, data_dir).drift_log())


def model_overview(spark: SparkSession, data_dir: str, project: str = "fleet_failure_30d") -> DataFrame:
    """A project's model cards with their recorded metrics."""
    return rep.model_overview(Tables(spark, data_dir).model_cards(), project)


def release_gate(spark: SparkSession, data_dir: str, min_recall: float = 0.85) -> DataFrame:
    """Per model card: recall target met, approver named, releasable."""
    return rep.release_gate(Tables(spark, data_dir).model_cards(), min_recall)


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate deciles and median of drift features per snapshot date."""
    return mon.approx_profiles(Tables(spark, data_dir).fleet_snapshot())


def log_prediction_distribution(spark: SparkSession, data_dir: str, run_time=DEFAULT_RUN_TIME,
                                warehouse: Warehouse | None = None) -> DataFrame:
    """Per tier: asset count and mean probability, appended to the distribution log."""
    wh = warehouse or Warehouse.create(spark, data_dir)
    now = _ts(run_time)
    rows = mon.prediction_distribution(wh.scores().read(), now)
    written = wh.distribution_log().append(rows, now.isoformat())
    return written.select("risk_tier", "asset_count", "avg_probability", "logged_at")


def refresh_feature_baseline(spark: SparkSession, data_dir: str, snapshot_date=DEFAULT_SNAPSHOT,
                             warehouse: Warehouse | None = None) -> DataFrame:
    """Set the drift-feature baseline means from the feature table (new version)."""
    wh = warehouse or Warehouse.create(spark, data_dir)
    features = feature_table(spark, data_dir, snapshot_date, needed=set(mon.BASELINE_FEATURES))
    table = wh.feature_baseline()
    return table.write(mon.refresh_baseline(features, table.read()))


def check_feature_drift(spark: SparkSession, data_dir: str, snapshot_date=DEFAULT_SNAPSHOT,
                        threshold: float = 15.0, run_time=DEFAULT_RUN_TIME,
                        warehouse: Warehouse | None = None) -> DataFrame:
    """Compare feature means with baselines, flag shifts above the threshold and
    append the checks to the drift log (a retry with the same time replaces them)."""
    wh = warehouse or Warehouse.create(spark, data_dir)
    now = _ts(run_time)
    baseline = wh.feature_baseline().read()
    features = feature_table(spark, data_dir, snapshot_date, needed=set(mon.baseline_names(baseline)))
    rows = mon.check_drift(features, baseline, now, threshold)
    written = wh.drift_log().append(rows, now.isoformat())
    return written.select("feature_name", "baseline_mean", "current_mean", "pct_change",
                          "drift_flag", "checked_at")


def drift_by_snapshot(spark: SparkSession, data_dir: str, threshold: float = 15.0) -> DataFrame:
    """Drift of every snapshot's feature means against the stored baselines."""
    t = Tables(spark, data_dir)
    return drift.snapshot_drift(t.fleet_snapshot(), t.asset_type_dim(), t.quarantine_log(), t.feature_baseline(), threshold)


# ---------------------------------------------------------------------------
# Reviews and referential integrity
# ---------------------------------------------------------------------------

def _known_ids(spark, data_dir) -> DataFrame:
    t = Tables(spark, data_dir)
    return cur.known_asset_ids(t.fleet_snapshot(), t.asset_type_dim(), t.quarantine_log())


def review_override_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly review counts, flips and flip rate."""
    return rev.override_trend(Tables(spark, data_dir).review_feedback())


def feedback_labels(spark: SparkSession, data_dir: str, snapshot_date=DEFAULT_SNAPSHOT) -> DataFrame:
    """Next-cycle labels: latest reviewer override, else the observed label."""
    return rev.feedback_labels(curated_snapshot(spark, data_dir, snapshot_date, ["asset_id", "failure_within_30d"]),
                               Tables(spark, data_dir).review_feedback())


def foreign_key_check(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Scores and reviews naming no curated asset; orphan scores are removed
    from the stored score table (a new version)."""
    wh = warehouse or Warehouse.create(spark, data_dir)
    t = Tables(spark, data_dir)
    known = cut_lineage(_known_ids(spark, data_dir))
    orphans = rev.orphan_references(t.fleet_scores(), t.review_feedback(), known)
    scores = wh.scores()
    scores.write(rev.cascade_scores(scores.read(), known))
    return orphans


def review_feedback_capture(spark: SparkSession, data_dir: str,
                            warehouse: Warehouse | None = None) -> DataFrame:
    """Add reviews of known assets to the feedback log, those that it has not yet;
    set others aside.  Returns the given reviews as logged."""
    wh = warehouse or Warehouse.create(spark, data_dir)
    t = Tables(spark, data_dir)
    known = cut_lineage(_known_ids(spark, data_dir))
    reviews = t.review_feedback()
    accepted = rev.accepted_reviews(reviews, known)
    wh.add_new("predictions/review_rejects", rev.rejected_reviews(reviews, known), "review_id")
    log = wh.add_new("predictions/human_review_feedback", accepted, "review_id")
    return log.join(reviews.select("review_id"), "review_id", "left_semi")


# ---------------------------------------------------------------------------
# Extract loading
# ---------------------------------------------------------------------------

DEFAULT_EXTRACT_DATE = "2027-01-01"


def load_snapshot_extract(spark: SparkSession, data_dir: str, batch_id: int = 1,
                          run_time=DEFAULT_RUN_TIME, snapshot_date=DEFAULT_EXTRACT_DATE,
                          warehouse: Warehouse | None = None) -> DataFrame:
    """Load the CSV extract into typed raw rows stamped with batch, load time and
    snapshot date; rejected lines are set aside with their reason.  The raw table
    is partitioned by (snapshot_date, load_batch_id), so rerunning a batch
    replaces exactly its earlier rows."""
    wh = warehouse or Warehouse.create(spark, data_dir)
    return extract.load_extract(wh, Tables(spark, data_dir).extract_lines(), batch_id, _ts(run_time), _date(snapshot_date))


def extract_parse_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every extract line that cannot be loaded, with its reason."""
    return extract.parse_errors(Tables(spark, data_dir).extract_lines())


def schema_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each extract field that does not convert to its declared column type."""
    return extract.nonconforming_fields(Tables(spark, data_dir).extract_lines())


# ---------------------------------------------------------------------------
# Models
# ---------------------------------------------------------------------------

_FITTED: dict = {}


def trained_model(spark: SparkSession, data_dir: str, algorithm: str, version: str,
                  snapshot_date=DEFAULT_SNAPSHOT, params: dict | None = None,
                  eval_split: str = "test", features: DataFrame | None = None) -> tr.TrainedModel:
    """Fit (or reuse, within this Spark application) a model on the features of S,
    evaluated on ``eval_split``.

    Fitting is deterministic for the same data, effective parameters and seed,
    so a model fitted earlier in the same application is reused under the new
    version name (and re-evaluated when another split is asked for).  ``features``
    may pass the features of S where they are at hand."""
    fit_key = (spark.sparkContext.applicationId, data_dir, folder_stamp(spark, data_dir),
               str(_date(snapshot_date)), algorithm,
               json.dumps(tr.effective_params(algorithm, params), sort_keys=True))
    key = fit_key + (eval_split,)
    if key not in _FITTED:
        if features is None:  # fitting and evaluating read them several times
            features = cut_lineage(feature_table(spark, data_dir, snapshot_date))
        fitted = next((m for k, m in list(_FITTED.items()) if k[:-1] == fit_key), None)
        if fitted is None:
            _FITTED[key] = tr.train(features, algorithm, version, params, eval_split=eval_split)
        else:
            _FITTED[key] = tr.evaluate_on(fitted, features, eval_split)
    return dataclasses.replace(_FITTED[key], version=version)


def _quality_row(spark: SparkSession, trained: tr.TrainedModel) -> DataFrame:
    m = trained.metrics
    return spark.createDataFrame(
        [(trained.version, trained.algorithm, trained.train_rows, trained.test_rows,
          m.get("auc"), m.get("accuracy"), m.get("precision"), m.get("recall"))],
        "model_version string, algorithm string, train_rows long, test_rows long, auc double, "
        "accuracy double, precision double, recall double")


def _train_job(spark, data_dir, algorithm, version, snapshot_date, run_time, warehouse, params=None):
    wh = warehouse or Warehouse.create(spark, data_dir)
    trained = trained_model(spark, data_dir, algorithm, version, snapshot_date, params)
    register_model(spark, wh, trained, _date(snapshot_date), _ts(run_time))
    return _quality_row(spark, trained)


def train_failure_model(spark: SparkSession, data_dir: str, snapshot_date=DEFAULT_SNAPSHOT,
                        version: str = "gbt_v1", run_time=DEFAULT_RUN_TIME,
                        warehouse: Warehouse | None = None) -> DataFrame:
    """Fit the main boosted-tree model, save it, record its card, report test quality."""
    return _train_job(spark, data_dir, tr.GBT, version, snapshot_date, run_time, warehouse)


def train_challenger_logistic(spark: SparkSession, data_dir: str, snapshot_date=DEFAULT_SNAPSHOT,
                              version: str = "logit_v1", run_time=DEFAULT_RUN_TIME,
                              warehouse: Warehouse | None = None) -> DataFrame:
    """Fit the L2 logistic challenger (coefficients kept per input), report test quality."""
    return _train_job(spark, data_dir, tr.LOGISTIC, version, snapshot_date, run_time, warehouse)


def train_svm(spark: SparkSession, data_dir: str, snapshot_date=DEFAULT_SNAPSHOT,
              version: str = "svm_v1", run_time=DEFAULT_RUN_TIME,
              warehouse: Warehouse | None = None) -> DataFrame:
    """Fit a linear SVM with margin calibration, report test quality."""
    return _train_job(spark, data_dir, tr.SVM, version, snapshot_date, run_time, warehouse)


def train_neural_net(spark: SparkSession, data_dir: str, snapshot_date=DEFAULT_SNAPSHOT,
                     version: str = "mlp_v1", run_time=DEFAULT_RUN_TIME,
                     warehouse: Warehouse | None = None) -> DataFrame:
    """Fit a small feed-forward network on standardised inputs, report test quality."""
    return _train_job(spark, data_dir, tr.NEURAL_NET, version, snapshot_date, run_time, warehouse)


def model_card_record(spark: SparkSession, data_dir: str, snapshot_date=DEFAULT_SNAPSHOT,
                      version: str = "gbt_v1", run_time=DEFAULT_RUN_TIME,
                      warehouse: Warehouse | None = None) -> DataFrame:
    """Train the main model and return the governance card appended for it."""
    wh = warehouse or Warehouse.create(spark, data_dir)
    trained = trained_model(spark, data_dir, tr.GBT, version, snapshot_date)
    return register_model(spark, wh, trained, _date(snapshot_date), _ts(run_time))


def training_matrix(spark: SparkSession, data_dir: str, snapshot_date=DEFAULT_SNAPSHOT) -> DataFrame:
    """Labelled feature rows as (asset_id, data_split, label, features array)."""
    return mx.training_matrix(feature_table(spark, data_dir, snapshot_date))


def random_holdout(spark: SparkSession, data_dir: str, snapshot_date=DEFAULT_SNAPSHOT,
                   seed: int = 42, fraction: float = 0.15) -> DataFrame:
    """Seeded 15% holdout decided only by (asset_id, seed)."""
    f = curated_snapshot(spark, data_dir, snapshot_date, ["asset_id"])
    return f.select("asset_id", (seeded_uniform(F.col("asset_id"), seed) < F.lit(fraction)).alias("is_holdout"))


def retrain_model(spark: SparkSession, data_dir: str, previous_snapshot="2026-10-01",
                  snapshot_date="2026-11-01", version: str = "gbt_retrained",
                  run_time=DEFAULT_RUN_TIME, warehouse: Warehouse | None = None) -> DataFrame:
    """Refit the main model on the newest labelled snapshot under a new version
    and compare it with the previous month's model on the same test rows."""
    wh = warehouse or Warehouse.create(spark, data_dir)
    previous, current = side_by_side(
        lambda: trained_model(spark, data_dir, tr.GBT, f"{version}_previous", previous_snapshot),
        lambda: trained_model(spark, data_dir, tr.GBT, version, snapshot_date))
    register_model(spark, wh, current, _date(snapshot_date), _ts(run_time))
    test = mx.labelled(feature_table(spark, data_dir, snapshot_date)).where(F.col("data_split") == "test")
    test = cut_lineage(test)
    rows = []
    for label, m in (("previous", previous), ("current", current)):
        scored = tr.score(m.model, test, m.numeric_inputs).select("label", "p").cache()
        n = scored.count()
        metrics = tr.evaluate(scored)
        scored.unpersist()
        rows.append((label, n, metrics["auc"], metrics["recall"]))
    return spark.createDataFrame(rows, "model_version string, test_rows long, auc double, recall double")


def retrain_with_feedback(spark: SparkSession, data_dir: str, snapshot_date=DEFAULT_SNAPSHOT,
                          version: str = "gbt_feedback", run_time=DEFAULT_RUN_TIME, params: dict | None = None,
                          warehouse: Warehouse | None = None) -> DataFrame:
    """Fit the main model on observed outcomes and again on labels corrected by reviewers, and
    test both on the same observed outcomes.  The second is saved with its card.

    Rows whose label is not 0 or 1 are not learned from; a model without rows has no figures."""
    wh = warehouse or Warehouse.create(spark, data_dir)
    features = cut_lineage(feature_table(spark, data_dir, snapshot_date))
    labels = rev.feedback_labels(features, Tables(spark, data_dir).review_feedback())
    observed, training = F.col(mx.LABEL), F.col("data_split") == "train"
    both = cut_lineage(features.join(labels.select("asset_id", "training_label"), "asset_id"))
    corrected = both.withColumn("_observed", observed).withColumn(
        mx.LABEL, F.when(training, F.col("training_label")).otherwise(observed))
    relabelled = corrected.where(training & observed.isin(0, 1) & ~observed.eqNullSafe(F.col("_observed"))).count()

    def quality(source: str, data: DataFrame, changed: int) -> tuple:
        data = data.select(features.columns).where(observed.isin(0, 1))
        if data.where(training).isEmpty():
            return source, 0, 0, data.where("data_split = 'test'").count(), None, None, None
        if source == "observed":
            fitted = trained_model(spark, data_dir, tr.GBT, source, snapshot_date, params, features=data)
        else:
            fitted = tr.train(data, tr.GBT, version, params)
            register_model(spark, wh, fitted, _date(snapshot_date), _ts(run_time))
        m = fitted.metrics
        return source, fitted.train_rows, changed, fitted.test_rows, m["auc"], m["precision"], m["recall"]
    rows = side_by_side(lambda: quality("observed", features, 0), lambda: quality("feedback", corrected, relabelled))
    return spark.createDataFrame(rows, "label_source string, train_rows long, relabelled_rows long, test_rows long, "
                                       "auc double, precision double, recall double")


def tune_boosted_trees(spark: SparkSession, data_dir: str, snapshot_date=DEFAULT_SNAPSHOT,
                       depths=(4, 6), trees=(100, 300), version: str = "gbt_tuned",
                       run_time=DEFAULT_RUN_TIME, warehouse: Warehouse | None = None) -> DataFrame:
    """Grid search over depth and tree count, chosen by validation AUC (ties to
    fewer trees, then lower depth); the chosen model is saved with its card.  One
    fit a depth serves all tree counts."""
    wh = warehouse or Warehouse.create(spark, data_dir)
    features = cut_lineage(feature_table(spark, data_dir, snapshot_date))

    def fit(depth: int) -> tr.TrainedModel:
        params = {"max_depth": depth, "n_estimators": max(trees)}
        return trained_model(spark, data_dir, tr.GBT, version, snapshot_date, params, features=features)
    results = []
    for depth, fitted in zip(depths, side_by_side(*(partial(fit, depth) for depth in depths))):
        for n, (rows, metrics) in staged.quality_by_trees(fitted, features, "validation", list(trees)).items():
            results.append((depth, n, dataclasses.replace(staged.first_trees(fitted, n), test_rows=rows, metrics=metrics)))
    best = max(results, key=lambda r: (r[2].metrics["auc"] if r[2].metrics["auc"] is not None else -1.0,
                                       -r[1], -r[0]))
    register_model(spark, wh, best[2], _date(snapshot_date), _ts(run_time))
    rows = [(d, n, m.test_rows, m.metrics["auc"], (d, n) == (best[0], best[1])) for d, n, m in results]
    return spark.createDataFrame(
        rows, "max_depth int, n_trees int, validation_rows long, validation_auc double, chosen boolean")


def boosting_curve(spark: SparkSession, data_dir: str, snapshot_date=DEFAULT_SNAPSHOT, step: int = 25) -> DataFrame:
    """Validation quality of the main model after every ``step`` of its trees, to show
    how many it needs and when more begin to harm."""
    features = cut_lineage(feature_table(spark, data_dir, snapshot_date))
    fitted = trained_model(spark, data_dir, tr.GBT, "curve", snapshot_date, features=features)
    total = int(fitted.params["n_estimators"])
    found = staged.quality_by_trees(fitted, features, "validation", [*range(step, total, step), total])
    return spark.createDataFrame([(n, rows, m["auc"], m["precision"], m["recall"]) for n, (rows, m) in found.items()],
                                 "n_trees int, validation_rows long, auc double, precision double, recall double")


def model_decay_by_snapshot(spark: SparkSession, data_dir: str, cut="2026-10-01", label_days: int = 30) -> DataFrame:
    """Train once on the snapshots whose outcomes were known at ``cut`` and measure
    the model on each snapshot from then on, to show when it needs retraining."""
    t = Tables(spark, data_dir)
    cut = _date(cut)
    curated = cut_lineage(cur.curated_rows(t.fleet_snapshot(), t.asset_type_dim(), t.quarantine_log()))
    features = cut_lineage(feat.build_features(curated, t.asset_type_dim()))
    past = features.where(F.date_add("snapshot_date", label_days) <= F.lit(cut)).withColumn("data_split", F.lit("train"))
    later = mx.labelled(features.where(F.col("snapshot_date") >= F.lit(cut)))
    trained = None if mx.labelled(past).isEmpty() else tr.train(past, tr.GBT, "decay")
    if trained:
        later = tr.score(trained.model, later, trained.numeric_inputs)
    else:
        later = later.withColumn("p", F.lit(None).cast("double"))
    scored = cut_lineage(later.select("snapshot_date", "label", "p"))
    dates = t.fleet_snapshot().where(F.col("snapshot_date") >= F.lit(cut)).select("snapshot_date").distinct().collect()
    rows = []
    for (date,) in dates:
        on_date = scored.where(F.col("snapshot_date") == F.lit(date))
        metrics = tr.evaluate(on_date) if trained else {}
        rows.append((date, trained.train_rows if trained else 0, on_date.count(),
                     metrics.get("auc"), metrics.get("precision"), metrics.get("recall")))
    return spark.createDataFrame(rows, "snapshot_date date, train_rows long, test_rows long, auc double, "
                                       "precision double, recall double")


def model_fit_timing(spark: SparkSession, data_dir: str, snapshot_date=DEFAULT_SNAPSHOT) -> DataFrame:
    """Seconds that preparing, fitting and evaluating the boosted-tree model take on
    the features of one snapshot, which are built beforehand; models fitted earlier
    are not reused."""
    features = cut_lineage(feature_table(spark, data_dir, snapshot_date))
    start = time.perf_counter()
    trained = tr.train(features, tr.GBT, "timing")
    seconds = time.perf_counter() - start
    return spark.createDataFrame([(trained.train_rows, int(trained.params["n_estimators"]), seconds)],
                                 "train_rows long, n_trees int, fit_seconds double")


def holdout_comparison(spark: SparkSession, data_dir: str, snapshot_date=DEFAULT_SNAPSHOT) -> DataFrame:
    """Main model and challenger side by side on held-out test assets only."""
    main = trained_model(spark, data_dir, tr.GBT, "main", snapshot_date)
    challenger = trained_model(spark, data_dir, tr.LOGISTIC, "challenger", snapshot_date)
    test = cut_lineage(mx.labelled(feature_table(spark, data_dir, snapshot_date))
                       .where(F.col("data_split") == "test"))
    out = None
    for name, m in (("main", main), ("challenger", challenger)):
        scored = tr.score(m.model, test, m.numeric_inputs).select(
            F.lit(name).alias("model_version"),
            F.bround(F.col("p"), 0).cast("smallint").alias("predicted_class"),
            F.col("failure_within_30d").alias("actual_failure_within_30d"))
        out = scored if out is None else out.unionByName(scored)
    return rep.classification_quality(out, "model_version")


def score_fleet(spark: SparkSession, data_dir: str, snapshot_date=DEFAULT_SNAPSHOT,
                version: str = "gbt_v1", run_time=DEFAULT_RUN_TIME,
                warehouse: Warehouse | None = None) -> DataFrame:
    """Score every feature row with the model saved as ``version``, assign class and
    tier, and upsert into the score table (a new version, switched after success).
    A version that is not saved yet is first trained and registered."""
    wh = warehouse or Warehouse.create(spark, data_dir)
    model = stored_model(spark, wh, version)
    if model is None:
        trained = trained_model(spark, data_dir, tr.GBT, version, snapshot_date)
        register_model(spark, wh, trained, _date(snapshot_date), _ts(run_time))
        model = trained.model
    scored = tr.score(model, feature_table(spark, data_dir, snapshot_date))
    new = cut_lineage(sc.assign_scores(scored, "p", version, _ts(run_time)))
    sc.assert_unique_keys(new)
    scores = wh.scores()
    return scores.write(sc.upsert_scores(scores.read(), new))


def top_contributing_feature(spark: SparkSession, data_dir: str, snapshot_date=DEFAULT_SNAPSHOT,
                             warehouse: Warehouse | None = None) -> DataFrame:
    """Per feature row, the input that pushes the logistic score up the most
    (coefficient x (value - train mean)); the names are written into the score
    table's top_contributing_feature column."""
    wh = warehouse or Warehouse.create(spark, data_dir)
    features = cut_lineage(feature_table(spark, data_dir, snapshot_date))
    m = trained_model(spark, data_dir, tr.LOGISTIC, "challenger", snapshot_date, features=features)
    tops = explain.top_contributions(features, m)
    scores = wh.scores()
    scores.write(explain.with_top_feature(scores.read(), tops))
    return tops


def score_reasons(spark: SparkSession, data_dir: str, snapshot_date=DEFAULT_SNAPSHOT, n: int = 3) -> DataFrame:
    """The ``n`` inputs that push each asset's main-model score up the most, so that a
    mechanic sees why the asset is in the queue; parts add up to the score's margin."""
    features = cut_lineage(feature_table(spark, data_dir, snapshot_date))
    model = trained_model(spark, data_dir, tr.GBT, "main", snapshot_date, features=features)
    return tree_paths.strongest(tree_paths.score_contributions(features, model), n)


# ---------------------------------------------------------------------------
# Whole-pipeline plans
# ---------------------------------------------------------------------------

def end_to_end_refresh(spark: SparkSession, data_dir: str, snapshot_date=DEFAULT_EXTRACT_DATE,
                       run_time=DEFAULT_RUN_TIME, batch_id: int = 1,
                       warehouse: Warehouse | None = None) -> DataFrame:
    """The monthly run on the new extract: load, check, curate, build features,
    train, score and upsert, check drift and log the distribution.  Restartable:
    rerunning with the same warehouse and run time resumes at the first
    unfinished stage.  Returns (stage, row_count)."""
    wh = warehouse or Warehouse.create(spark, data_dir)
    return refresh.monthly_refresh(spark, data_dir, wh, _date(snapshot_date), _ts(run_time), batch_id)


def publish_layers(spark: SparkSession, data_dir: str, snapshot_date=DEFAULT_SNAPSHOT,
                   run_time=DEFAULT_RUN_TIME, warehouse: Warehouse | None = None) -> DataFrame:
    """Register the layers' tables and the bi views in the catalog, described.
    What the warehouse has written itself is shown in its current state."""
    wh = warehouse or Warehouse.create(spark, data_dir)
    curate_snapshot(spark, data_dir, snapshot_date, run_time, wh)
    build_feature_table(spark, data_dir, snapshot_date, "v1", wh)
    src = lambda name: table_path(data_dir, name)
    def log(name: str, rows: AppendLog) -> str:
        """One folder with the given history and all appended runs."""
        wh.write_table(f"published/{name}", rows.read())
        return wh.path(f"published/{name}")
    feedback = wh.path("predictions/human_review_feedback")
    tables = {
        ("raw", "landed_snapshots"): (src("fleet_snapshot"), "Raw monthly fleet-health rows as landed"),
        ("raw", "loaded_extracts"): (wh.raw(), "Raw monthly fleet-health rows loaded from CSV extracts"),
        ("raw", "extract_lines"): (src("extract_lines"), "Received CSV extract, one row per line"),
        ("curated", "dim_asset_type"): (wh.asset_type_dim().location() or src("asset_type_dim"),
                                        "Asset type to asset class"),
        ("curated", "fleet_health"): (wh.curated(), "Validated snapshot rows"),
        ("features", "fleet_health_features_v1"): (wh.path("features/fleet_health_features/version=v1"),
                                                   "Feature table version v1"),
        ("models", "model_card"): (log("model_card", wh.model_cards()), "Governance cards of trained models"),
        ("predictions", "fleet_failure_scores"): (wh.scores().location() or src("fleet_scores"),
                                                  "Current failure score per asset"),
        ("predictions", "human_review_feedback"): (feedback if path_exists(spark, feedback) else src("review_feedback"),
                                                   "Reviewer overrides"),
        ("monitoring", "dq_quarantine"): (log("dq_quarantine", wh.quarantine_log()), "Quality violations"),
        ("monitoring", "feature_baseline"): (wh.feature_baseline().location() or src("feature_baseline"),
                                             "Baseline means of drift features"),
        ("monitoring", "feature_drift_log"): (log("feature_drift_log", wh.drift_log()), "Drift checks"),
        ("monitoring", "prediction_distribution_log"): (log("prediction_distribution_log", wh.distribution_log()),
                                                        "Tier distribution logs"),
    }
    return catalog.publish(spark, wh.root, tables)


def fleet_health_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot date and asset type over the curated history: assets, mean
    active fault codes, mean brake wear, labelled assets and the observed 30-day
    failure rate among them - the month-on-month wear and failure signal."""
    t = Tables(spark, data_dir)
    cols = ["snapshot_date", "asset_type", "active_fault_code_count", "brake_wear_pct", "failure_within_30d"]
    c = cur.curated_rows(t.fleet_snapshot(), t.asset_type_dim(), t.quarantine_log(), cols)
    label = F.col("failure_within_30d")
    return c.groupBy("snapshot_date", "asset_type").agg(
        F.count(F.lit(1)).alias("assets"),
        F.round(F.avg(F.col("active_fault_code_count").cast("double")), 4).alias("mean_fault_codes"),
        F.round(F.avg(F.col("brake_wear_pct").cast("double")), 4).alias("mean_brake_wear_pct"),
        F.count(label).alias("labelled_assets"),
        F.avg(label.cast("double")).alias("failure_rate"))


def demand_forecast(spark: SparkSession, data_dir: str, start="2001-10-01") -> DataFrame:
    """Expected demand per item and shipping region 7, 14 and 30 days ahead, with the
    safety stock that covers demand 95 times in 100."""
    t = Tables(spark, data_dir)
    regions = demand.supplier_regions(t.read("supplier"), t.read("nation"), t.read("region"))
    return demand.forecast(demand.daily_demand(t.read("lineitem"), regions, _date(start)), _date(start))


def partner_risk_score(spark: SparkSession, data_dir: str, before="2001-10-01",
                       weights=(1.0, 1.0, 1.0), threshold: float = 1.0) -> DataFrame:
    """Risk of each shipping partner per month from open shipments, returns and cost, compared
    with the month's other partners; those above the threshold are to be escalated."""
    t = Tables(spark, data_dir)
    months = partners.partner_months(t.read("lineitem"), t.read("part"), _date(before))
    return partners.risk_scores(months, tuple(weights), threshold)
