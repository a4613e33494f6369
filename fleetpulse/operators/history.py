"""Each asset's own past as model features, from the curated snapshots before a row.

An asset has one curated row per snapshot date, so a window over one asset holds
at most as many rows as there are snapshots.  Only earlier rows are looked at, and a
failure counts once its 30 days have passed: what a model learns from was known then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

HISTORY_INPUTS = ["asset_id", "snapshot_date", "active_fault_code_count", "brake_wear_pct", "failure_within_30d"]
HISTORY_DESCRIPTIONS = {
    "snapshots_before": "Curated snapshots of the asset before this one",
    "days_since_previous": "Days since the asset's previous curated snapshot",
    "fault_codes_change": "Active fault codes, compared with the previous snapshot",
    "brake_wear_change": "Brake wear in percentage points, compared with the previous snapshot",
    "fault_codes_avg_before": "Mean active fault codes over all earlier snapshots",
    "known_failures": "Earlier snapshots followed by a failure within 30 days that had passed by this one",
}


def asset_history(curated: DataFrame, label_days: int = 30) -> DataFrame:
    """One row per curated row, with what its asset's earlier rows tell."""
    by_date = Window.partitionBy("asset_id").orderBy("_day")
    earlier = by_date.rowsBetween(Window.unboundedPreceding, -1)
    settled = by_date.rangeBetween(Window.unboundedPreceding, -label_days)
    faults, wear = F.col("active_fault_code_count").cast("long"), F.col("brake_wear_pct")
    return curated.withColumn("_day", F.unix_date("snapshot_date")).select(
        "asset_id", "snapshot_date",
        F.count(F.lit(1)).over(earlier).cast("int").alias("snapshots_before"),
        (F.col("_day") - F.lag("_day").over(by_date)).alias("days_since_previous"),
        (faults - F.lag(faults).over(by_date)).alias("fault_codes_change"),
        (wear - F.lag(wear).over(by_date)).cast(T.DecimalType(6, 1)).alias("brake_wear_change"),
        F.avg(faults).over(earlier).alias("fault_codes_avg_before"),
        F.count_if(F.col("failure_within_30d") == 1).over(settled).cast("int").alias("known_failures"))
