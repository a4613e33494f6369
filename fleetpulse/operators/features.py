"""Model features for one curated snapshot.

Every curated column is kept and these are added:

* ``asset_class`` from the asset-type dimension (NULL when unmatched)
* ``open_recall_flag_num``, ``critical_fault_flag_num``: exactly 'Y' → 1, else 0
* four exact ratios rounded half away from zero (NULL on a zero or NULL input)
* ``fault_codes_z_within_type``: fault-code count standardised within its type
* ``maintenance_recency_quintile``: global NTILE(5), longest since maintenance first
* ``data_split``: train / validation / test from an md5 hash of the id

Per-type statistics come from one aggregate (a handful of rows, bounded by
the dimension) broadcast back, so no window runs over asset rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetpulse.functions.hashing import md5_hash32, split_from_hash
from fleetpulse.functions.numeric import with_exact_ratio
from fleetpulse.operators.common import BROADCAST_ROW_LIMIT, bounded_broadcast
from fleetpulse.operators.quantiles import approx_ntile, exact_ntile
from fleetpulse.schemas import SNAPSHOT_NAMES

# Ratio features: (name, numerator, numerator scale, denominator, denominator scale, places).
RATIO_FEATURES = [
    ("unscheduled_repair_ratio", "unscheduled_repair_count_last_12m", 0,
     "total_maintenance_events_lifetime", 0, 3),
    ("repair_cost_to_asset_value_ratio", "avg_repair_cost_last_12m_usd", 2,
     "purchase_cost_usd", 2, 4),
    ("downtime_per_trip", "downtime_hours_last_12m", 1, "total_trips_last_90d", 0, 3),
    ("fault_codes_per_age_year", "active_fault_code_count", 0, "asset_age_years", 2, 3),
]

FEATURE_DESCRIPTIONS = {
    "asset_class": "Class of the asset type from the asset-type dimension; NULL when unmatched",
    "open_recall_flag_num": "1 when open_recall_flag is exactly 'Y', else 0",
    "critical_fault_flag_num": "1 when critical_fault_code_flag is exactly 'Y', else 0",
    "unscheduled_repair_ratio": "Unscheduled repairs (12 months) per lifetime maintenance event, 3 places",
    "repair_cost_to_asset_value_ratio": "Average 12-month repair cost per purchase cost, 4 places",
    "downtime_per_trip": "Downtime hours (12 months) per trip (90 days), 3 places",
    "fault_codes_per_age_year": "Active fault codes per year of asset age, 3 places",
    "fault_codes_z_within_type": "Active fault codes standardised within asset type (sample deviation), 3 places",
    "maintenance_recency_quintile": "Quintile of days since last maintenance; 1 = longest since maintenance",
    "data_split": "train / validation / test from an md5 hash of asset_id (70/15/15)",
}

DERIVED_COLUMNS = list(FEATURE_DESCRIPTIONS)

_FLAGS = ("open_recall_flag", "critical_fault_code_flag")
# Stored columns, besides id and date, that derived ones are computed from.
SOURCE_COLUMNS = {
    "asset_class": ("asset_type",),
    "open_recall_flag_num": _FLAGS,
    "critical_fault_flag_num": _FLAGS,
    **{name: (num, den) for name, num, _, den, _, _ in RATIO_FEATURES},
    "fault_codes_z_within_type": ("asset_type", "active_fault_code_count"),
    "maintenance_recency_quintile": ("days_since_last_maintenance",),
    "data_split": (),
}


def stored_columns(needed: set[str] | None) -> list[str] | None:
    """The curated columns that hold all ``needed`` features or what they are computed from; None means all."""
    if needed is None:
        return None
    used = needed.union(*(SOURCE_COLUMNS.get(name, ()) for name in needed)) - {"snapshot_date", "asset_id"}
    return ["snapshot_date", "asset_id", *(c for c in SNAPSHOT_NAMES if c in used)]


def enrich_asset_class(df: DataFrame, dim: DataFrame) -> DataFrame:
    """Left-join the class of each row's exact asset_type."""
    classes = bounded_broadcast(dim.select(F.col("asset_type").alias("_t"), "asset_class")
                                .dropDuplicates(["_t"]))
    return df.join(classes, df["asset_type"] == classes["_t"], "left").drop("_t")


def encode_flags(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "open_recall_flag_num": F.when(F.col("open_recall_flag") == "Y", 1).otherwise(0).cast("int"),
        "critical_fault_flag_num": F.when(F.col("critical_fault_code_flag") == "Y", 1).otherwise(0).cast("int"),
    })


def add_ratios(df: DataFrame, which: list[str] | None = None) -> DataFrame:
    for name, num, ns, den, ds, places in RATIO_FEATURES:
        if which is None or name in which:
            df = with_exact_ratio(df, name, num, den, places, ns, ds)
    return df


def cohort_zscore(df: DataFrame, value_col: str, by: list[str], out_col: str, places: int = 3,
                  max_cohorts: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """(value - cohort mean) / cohort sample deviation, rounded; NULL for a
    one-value or constant cohort.  The per-cohort table is broadcast only when
    its size is proven small; otherwise it is joined by shuffle."""
    stats = df.groupBy(*by).agg(
        F.avg(F.col(value_col).cast("double")).alias("_mean"),
        F.stddev_samp(F.col(value_col).cast("double")).alias("_sd"),
        F.count(value_col).alias("_cnt"))
    stats = stats.select(*[F.col(c).alias(f"_by_{c}") for c in by], "_mean", "_sd", "_cnt")
    stats = bounded_broadcast(stats, max_cohorts)
    cond = None
    for c in by:
        e = df[c].eqNullSafe(stats[f"_by_{c}"])
        cond = e if cond is None else (cond & e)
    joined = df.join(stats, cond, "left").drop(*[f"_by_{c}" for c in by])
    z = (F.col(value_col).cast("double") - F.col("_mean")) / F.col("_sd")
    valid = F.col(value_col).isNotNull() & (F.col("_cnt") >= 2) & (F.col("_sd") != 0)
    return (joined.withColumn(out_col, F.when(valid, F.round(z, places)).cast(T.DoubleType()))
            .drop("_mean", "_sd", "_cnt"))


def recency_quintile(df: DataFrame, exact: bool = True,
                     value_col: str = "days_since_last_maintenance",
                     out_col: str = "maintenance_recency_quintile",
                     per_snapshot: bool = True) -> DataFrame:
    """Quintile within each snapshot date (rows of one date give one ordering)."""
    if exact:
        return exact_ntile(df, 5, value_col, "asset_id", out_col,
                           partition_by=["snapshot_date"] if per_snapshot else None)
    return approx_ntile(df, 5, value_col, "asset_id", out_col)


def add_hash_split(df: DataFrame, mode: str = "uniform", key: str = "asset_id",
                   out_col: str = "data_split") -> DataFrame:
    return df.withColumn(out_col, split_from_hash(md5_hash32(F.col(key)), mode))


def build_features(curated: DataFrame, dim: DataFrame, exact_quintile: bool = True,
                   needed: set[str] | None = None) -> DataFrame:
    """The feature table: curated columns in order, then the derived columns.

    Cohorts (z-score) and buckets (quintile) are computed within each snapshot
    date, so curated rows of several dates give each date's own features.
    ``needed`` limits the derived columns to those named (the quintile needs a
    global sort, so jobs that do not use it skip it)."""
    wanted = [c for c in DERIVED_COLUMNS if needed is None or c in needed]
    base_cols = curated.columns
    df = curated
    if "asset_class" in wanted:
        df = enrich_asset_class(df, dim)
    if {"open_recall_flag_num", "critical_fault_flag_num"} & set(wanted):
        df = encode_flags(df)
    df = add_ratios(df, [c for c in wanted if c in {r[0] for r in RATIO_FEATURES}])
    if "fault_codes_z_within_type" in wanted:
        df = cohort_zscore(df, "active_fault_code_count", ["snapshot_date", "asset_type"],
                           "fault_codes_z_within_type")
    if "maintenance_recency_quintile" in wanted:
        df = recency_quintile(df, exact=exact_quintile)
    if "data_split" in wanted:
        df = add_hash_split(df)
    return df.select(*base_cols, *wanted)
