"""Reprocessing of snapshots that received rows after they were processed.

A late row can add an asset to its snapshot, or remove one: a second row of an
asset breaks the uniqueness rule.  Affected snapshots are therefore curated anew
from all their rows, and their features rebuilt; other snapshots stay as they are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.operators.common import cut_lineage
from fleetpulse.operators.curate import curated_rows
from fleetpulse.operators.features import build_features
from fleetpulse.operators.quality import quality_violations
from fleetpulse.warehouse import Warehouse


def reprocess(wh: Warehouse, raw: DataFrame, dim: DataFrame, quarantine: DataFrame,
              processed_until: dt.datetime, run_time: dt.datetime) -> DataFrame:
    """Rebuild every snapshot with rows loaded both up to and after ``processed_until``.

    Returns per such snapshot its late rows, its curated rows, and the assets that
    the rebuild adds and removes.  Violations that only the late rows bring are
    appended to the quarantine log; a retry replaces them."""
    late = F.col("loaded_at") > F.lit(processed_until).cast("timestamp")
    # One row per snapshot date.
    counts = (raw.groupBy("snapshot_date").agg(F.count_if(late).alias("late_rows"), F.count_if(~late).alias("early_rows"))
              .where("late_rows > 0 and early_rows > 0").select("snapshot_date", "late_rows").collect())
    affected = wh.spark.createDataFrame(counts, "snapshot_date date, late_rows long")
    dates = [r["snapshot_date"] for r in counts]
    rows = raw.where(F.col("snapshot_date").isin(dates))
    replaced = [{"snapshot_date": d} for d in dates]

    after = cut_lineage(curated_rows(rows, dim, quarantine))
    wh.curated().write(after, replaced)
    features = cut_lineage(build_features(after, dim))
    wh.feature_history(features.schema).write(features, replaced)

    known = quality_violations(rows.where(~late), dim, carry=("snapshot_date",))
    new = quality_violations(rows, dim, carry=("snapshot_date",)).exceptAll(known).drop("snapshot_date")
    wh.quarantine_log().append(new.withColumn("quarantined_at", F.lit(run_time).cast("timestamp")),
                               f"late-rows-{processed_until.isoformat()}")

    key = ["snapshot_date", "asset_id"]
    before = curated_rows(rows.where(~late), dim, quarantine, key).withColumn("before", F.lit(True))
    changes = (after.select(*key, F.lit(True).alias("after")).join(before, key, "full").groupBy("snapshot_date")
               .agg(F.count("after").alias("curated_rows"), F.count_if(F.col("before").isNull()).alias("assets_added"),
                    F.count_if(F.col("after").isNull()).alias("assets_removed")))
    return (affected.join(changes, "snapshot_date", "left")
            .na.fill(0, ["curated_rows", "assets_added", "assets_removed"]))
