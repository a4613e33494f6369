"""Publish the pipeline's tables and reporting views as named, described layers.

Each layer is a catalog database (raw, curated, features, models, predictions,
monitoring, bi) located under the warehouse root.  Tables are registered as
external Parquet tables over their folders, with a comment; a partitioned table
shows the partitions that are current when it is published.  SQL views join landed
snapshots with loaded extracts in the raw layer and make up the bi layer, so BI
readers query them by name and Catalyst inlines the views into each query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.schemas import SNAPSHOT_NAMES
from fleetpulse.sources.sinks import HIVE_NULL, PartitionedTable

LAYERS = {
    "raw": "Landed fleet-health snapshots, as received, plus audit columns",
    "curated": "Validated snapshots and reference dimensions",
    "features": "Versioned model feature tables",
    "models": "Model cards of trained models",
    "predictions": "Stored failure scores per asset and reviewer feedback",
    "monitoring": "Quarantine, drift and score-distribution logs and baselines",
    "bi": "Reporting views for BI readers",
}

_MARK = "fleetpulse.published"

# Views: (layer, name, description, SQL over the registered tables).
VIEWS = [
    ("raw", "fleet_health_snapshot", "Raw monthly fleet-health rows: landed snapshots and loaded extracts",
     f"""SELECT {", ".join(SNAPSHOT_NAMES)} FROM raw.landed_snapshots
        UNION ALL SELECT {", ".join(SNAPSHOT_NAMES)} FROM raw.loaded_extracts"""),
    ("bi", "asset_risk_overview", "Assets of the newest curated snapshot with current score, tier and actual outcome",
     """SELECT c.asset_id, c.asset_type, c.manufacturer, c.region, c.depot_location, c.route_type,
               c.asset_age_years, c.utilization_rate_pct, c.active_fault_code_count,
               c.critical_fault_code_flag, c.open_recall_flag, c.unscheduled_repair_count_last_12m,
               c.days_since_last_maintenance, c.downtime_hours_last_12m,
               c.total_maintenance_cost_lifetime_usd, s.predicted_probability, s.predicted_class,
               s.risk_tier, s.model_version, s.scored_at,
               c.failure_within_30d AS actual_failure_within_30d
        FROM curated.fleet_health c
        LEFT JOIN predictions.fleet_failure_scores s ON s.asset_id = c.asset_id
        WHERE c.snapshot_date = (SELECT max(snapshot_date) FROM curated.fleet_health)"""),
    ("bi", "model_quality_backtest", "Accuracy, precision and recall of stored classes per model version",
     """SELECT model_version, count(*) AS scored_assets,
               count_if(predicted_class = actual_failure_within_30d) / count(*) AS accuracy,
               try_divide(count_if(predicted_class = 1 AND actual_failure_within_30d = 1),
                          count_if(predicted_class = 1)) AS precision,
               try_divide(count_if(predicted_class = 1 AND actual_failure_within_30d = 1),
                          count_if(actual_failure_within_30d = 1)) AS recall
        FROM bi.asset_risk_overview GROUP BY model_version"""),
    ("bi", "risk_tier_summary", "Assets and mean probability by region, type and tier",
     """SELECT region, asset_type, risk_tier, count(*) AS asset_count,
               CAST(round(sum(predicted_probability) / nullif(count(predicted_probability), 0), 4) AS DECIMAL(10,4)) AS avg_predicted_probability
        FROM bi.asset_risk_overview GROUP BY region, asset_type, risk_tier"""),
    ("bi", "data_quality_summary", "Quarantine entries and last time seen per rule",
     """SELECT rule_violated, count(*) AS violation_count, max(quarantined_at) AS last_seen
        FROM monitoring.dq_quarantine GROUP BY rule_violated"""),
    ("bi", "drift_monitor", "Drift checks without the internal id",
     """SELECT feature_name, baseline_mean, current_mean, pct_change, drift_flag, checked_at
        FROM monitoring.feature_drift_log"""),
]


def _q(s: str) -> str:
    return s.replace("'", "\\'")


def _drop_own(spark: SparkSession, name: str, kind: str) -> None:
    """Drop a table or view that was published earlier; refuse one that somebody else made."""
    if not spark.catalog.tableExists(name):
        return
    marks = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}
    if marks.get(_MARK) != "true":
        raise ValueError(f"{name} exists and was not published by this job; rename it or publish to another catalog")
    spark.sql(f"DROP {kind} {name}")


def _register(spark: SparkSession, name: str, source: str | PartitionedTable, description: str) -> None:
    """An external table over a Parquet folder, or over the current partitions of a partitioned table."""
    about = f"COMMENT '{_q(description)}' TBLPROPERTIES ('{_MARK}' = 'true')"
    if isinstance(source, str):
        spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{source}' {about}")
        return
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema)
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet PARTITIONED BY ({', '.join(source.partition_cols)}) "
              f"LOCATION '{source.path}' {about}")
    for folder in source.partitions():
        parts = [part.split("=", 1) for part in folder.split("/")[-len(source.partition_cols):]]
        values = ", ".join(f"{c} = " + ("NULL" if v == HIVE_NULL else f"'{v}'") for c, v in parts)
        spark.sql(f"ALTER TABLE {name} ADD PARTITION ({values}) LOCATION '{folder}'")


def publish(spark: SparkSession, root: str, tables: dict[tuple[str, str], tuple[str | PartitionedTable, str]],
            views: list = VIEWS) -> DataFrame:
    """Register ``tables`` {(layer, name): (folder or partitioned table, description)} and the views.

    Objects published before are replaced; a table or view of the same name that was
    made by somebody else is left alone and ends the job.  Returns one row per published
    object: layer, name, kind, description."""
    for layer, comment in LAYERS.items():
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer} COMMENT '{_q(comment)}' "
                  f"LOCATION '{root}/catalog/{layer}.db'")
    listing = []
    for (layer, name), (source, description) in tables.items():
        _drop_own(spark, f"{layer}.{name}", "TABLE")
        _register(spark, f"{layer}.{name}", source, description)
        listing.append((layer, name, "table", description))
    for layer, name, description, sql in views:
        _drop_own(spark, f"{layer}.{name}", "VIEW")
        spark.sql(f"CREATE VIEW {layer}.{name} COMMENT '{_q(description)}' TBLPROPERTIES ('{_MARK}' = 'true') AS {sql}")
        listing.append((layer, name, "view", description))
    return spark.createDataFrame(listing, "layer string, name string, kind string, description string")
