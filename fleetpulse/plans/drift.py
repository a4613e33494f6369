"""Drift of every snapshot's feature means against the stored baselines."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fleetpulse.operators import monitoring as mon
from fleetpulse.operators.common import cut_lineage
from fleetpulse.operators.curate import curated_rows
from fleetpulse.operators.features import build_features, stored_columns


def snapshot_drift(raw: DataFrame, dim: DataFrame, quarantine: DataFrame, baseline: DataFrame,
                   threshold: float = 15.0) -> DataFrame:
    """One row per snapshot date of ``raw`` and baseline feature.

    Dates without curated rows get NULL means."""
    names = mon.baseline_names(baseline)
    curated = curated_rows(raw, dim, quarantine, stored_columns(set(names)))
    if set(names) & {"fault_codes_z_within_type", "maintenance_recency_quintile"}:
        curated = cut_lineage(curated)
    features = build_features(curated, dim, needed=set(names))
    means = mon.feature_means(features, names, ["snapshot_date"], all_groups=raw.select("snapshot_date").distinct())
    return mon.drift_rows(means, baseline, threshold).select(
        "snapshot_date", "feature_name", "baseline_mean", "current_mean", "pct_change", "drift_flag")
