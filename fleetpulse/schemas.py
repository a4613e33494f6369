"""Declared schemas of every table the pipeline reads or writes.

Schemas are explicit and never inferred from files.  The 45 source columns of
the fleet-health extract come first, in extract order, followed by the two
audit columns and the snapshot date.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 45 columns of the fleet-health CSV extract, in file order, with types.
SOURCE_COLUMNS: list[tuple[str, T.DataType]] = [
    ("asset_id", T.StringType()),
    ("asset_type", T.StringType()),
    ("asset_subtype_model", T.StringType()),
    ("manufacturer", T.StringType()),
    ("region", T.StringType()),
    ("depot_location", T.StringType()),
    ("in_service_date", T.DateType()),
    ("asset_age_years", T.DecimalType(6, 2)),
    ("purchase_cost_usd", T.DecimalType(12, 2)),
    ("current_odometer_miles", T.DecimalType(12, 0)),
    ("current_engine_hours", T.DecimalType(12, 0)),
    ("fuel_type", T.StringType()),
    ("avg_daily_miles_last_30d", T.DecimalType(10, 1)),
    ("avg_daily_hours_last_30d", T.DecimalType(8, 2)),
    ("utilization_rate_pct", T.DecimalType(5, 1)),
    ("total_trips_last_90d", T.IntegerType()),
    ("total_idle_hours_last_30d", T.DecimalType(8, 1)),
    ("load_factor_pct", T.DecimalType(5, 1)),
    ("route_type", T.StringType()),
    ("total_maintenance_events_lifetime", T.IntegerType()),
    ("scheduled_maintenance_count_last_12m", T.IntegerType()),
    ("unscheduled_repair_count_last_12m", T.IntegerType()),
    ("days_since_last_maintenance", T.DecimalType(8, 0)),
    ("days_since_last_major_repair", T.DecimalType(8, 0)),
    ("avg_repair_cost_last_12m_usd", T.DecimalType(12, 2)),
    ("total_maintenance_cost_lifetime_usd", T.DecimalType(14, 2)),
    ("last_maintenance_type", T.StringType()),
    ("open_recall_flag", T.StringType()),
    ("active_fault_code_count", T.IntegerType()),
    ("critical_fault_code_flag", T.StringType()),
    ("engine_temp_avg_last_30d_f", T.DecimalType(6, 1)),
    ("oil_pressure_avg_psi", T.DecimalType(6, 1)),
    ("battery_voltage_avg", T.DecimalType(5, 2)),
    ("brake_wear_pct", T.DecimalType(5, 1)),
    ("tire_tread_depth_mm", T.DecimalType(5, 2)),
    ("vibration_index", T.DecimalType(5, 2)),
    ("telematics_data_completeness_pct", T.DecimalType(5, 1)),
    ("driver_assigned_count_last_90d", T.IntegerType()),
    ("weather_exposure_index", T.DecimalType(5, 2)),
    ("cargo_weight_avg_lbs", T.DecimalType(10, 0)),
    ("inspection_pass_rate_pct_last_12m", T.DecimalType(5, 1)),
    ("downtime_events_last_12m", T.IntegerType()),
    ("downtime_hours_last_12m", T.DecimalType(10, 1)),
    ("failure_within_30d", T.ShortType()),
    ("days_to_next_failure_or_censor", T.DecimalType(6, 0)),
]

AUDIT_COLUMNS: list[tuple[str, T.DataType]] = [
    ("load_batch_id", T.LongType()),
    ("loaded_at", T.TimestampType()),
]

SNAPSHOT_DATE = ("snapshot_date", T.DateType())


def _struct(cols: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SOURCE_NAMES = [n for n, _ in SOURCE_COLUMNS]
SNAPSHOT_COLUMNS = SOURCE_COLUMNS + AUDIT_COLUMNS + [SNAPSHOT_DATE]
SNAPSHOT_NAMES = [n for n, _ in SNAPSHOT_COLUMNS]
SNAPSHOT_SCHEMA = _struct(SNAPSHOT_COLUMNS)

# The five percentage columns that must lie in [0, 100].
PERCENT_COLUMNS = [
    "utilization_rate_pct",
    "load_factor_pct",
    "brake_wear_pct",
    "telematics_data_completeness_pct",
    "inspection_pass_rate_pct_last_12m",
]

# Columns that leak the label or identify the row; never model inputs.
NON_FEATURE_COLUMNS = [
    "asset_id",
    "snapshot_date",
    "load_batch_id",
    "loaded_at",
    "data_split",
    "failure_within_30d",
    "days_to_next_failure_or_censor",
]

ASSET_TYPE_DIM_SCHEMA = _struct([("asset_type", T.StringType()), ("asset_class", T.StringType())])

QUARANTINE_SCHEMA = _struct([
    ("quarantine_id", T.LongType()),
    ("asset_id", T.StringType()),
    ("rule_violated", T.StringType()),
    ("detail", T.StringType()),
    ("quarantined_at", T.TimestampType()),
])

SCORES_SCHEMA = _struct([
    ("asset_id", T.StringType()),
    ("model_version", T.StringType()),
    ("predicted_probability", T.DecimalType(6, 5)),
    ("predicted_class", T.ShortType()),
    ("risk_tier", T.StringType()),
    ("top_contributing_feature", T.StringType()),
    ("scored_at", T.TimestampType()),
])
SCORE_NAMES = [f.name for f in SCORES_SCHEMA.fields]

REVIEW_SCHEMA = _struct([
    ("review_id", T.LongType()),
    ("asset_id", T.StringType()),
    ("reviewer_name", T.StringType()),
    ("model_predicted_class", T.ShortType()),
    ("reviewer_override_class", T.ShortType()),
    ("override_reason", T.StringType()),
    ("reviewed_at", T.TimestampType()),
])

BASELINE_SCHEMA = _struct([
    ("feature_name", T.StringType()),
    ("baseline_mean", T.DecimalType(24, 12)),
])

DRIFT_LOG_SCHEMA = _struct([
    ("check_id", T.LongType()),
    ("feature_name", T.StringType()),
    ("baseline_mean", T.DecimalType(24, 12)),
    ("current_mean", T.DecimalType(24, 12)),
    ("pct_change", T.DecimalType(24, 12)),
    ("drift_flag", T.BooleanType()),
    ("checked_at", T.TimestampType()),
])

MODEL_CARD_SCHEMA = _struct([
    ("model_id", T.LongType()),
    ("project_name", T.StringType()),
    ("model_version", T.StringType()),
    ("algorithm", T.StringType()),
    ("training_data_summary", T.StringType()),
    ("hyperparameters", T.StringType()),
    ("performance_metrics", T.StringType()),
    ("intended_use", T.StringType()),
    ("known_limitations", T.StringType()),
    ("trained_at", T.TimestampType()),
    ("approved_by", T.StringType()),
    ("risk_classification", T.StringType()),
])

DISTRIBUTION_LOG_SCHEMA = _struct([
    ("log_id", T.LongType()),
    ("risk_tier", T.StringType()),
    ("asset_count", T.LongType()),
    ("avg_probability", T.DecimalType(6, 5)),
    ("logged_at", T.TimestampType()),
])

EXTRACT_LINES_SCHEMA = _struct([
    ("file_name", T.StringType()),
    ("line_no", T.LongType()),
    ("line", T.StringType()),
])

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "fleet_snapshot": SNAPSHOT_SCHEMA,
    "asset_type_dim": ASSET_TYPE_DIM_SCHEMA,
    "quarantine_log": QUARANTINE_SCHEMA,
    "fleet_scores": SCORES_SCHEMA,
    "review_feedback": REVIEW_SCHEMA,
    "feature_baseline": BASELINE_SCHEMA,
    "drift_log": DRIFT_LOG_SCHEMA,
    "model_cards": MODEL_CARD_SCHEMA,
    "distribution_log": DISTRIBUTION_LOG_SCHEMA,
    "extract_lines": EXTRACT_LINES_SCHEMA,
}

REJECT_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()),
    T.StructField("reason", T.StringType()), T.StructField("load_batch_id", T.LongType())])
