"""Curation: publish a snapshot's validated rows, and raw-row de-duplication.

``curated_rows`` keeps rows of one snapshot date whose id is non-NULL, was
never quarantined and breaks no rule in this snapshot.  Because an id seen
on two rows is itself a violation (uniqueness), a surviving id has exactly one
row, so the job is one aggregate per id - count plus ``any_value`` of the
row - followed by an anti-join against the quarantine history.  The aggregate
combines map-side, so a hot id collapses before the shuffle, and its output is
already hash-partitioned by ``asset_id`` for the anti-join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.operators.quality import out_of_range, with_known_type
from fleetpulse.schemas import SNAPSHOT_NAMES


def row_passes_rules(dim_marked: DataFrame):
    """Row-rule check on a frame carrying ``_known_type``."""
    return (F.col("asset_type").isNotNull() & ~out_of_range(F.col("utilization_rate_pct"))
            & F.col("_known_type"))


def curated_rows(rows: DataFrame, dim: DataFrame, quarantine: DataFrame,
                 columns: list[str] | None = None) -> DataFrame:
    """Validated rows per snapshot date (pass one date's rows for one snapshot).

    Equivalent to: run the four rules on each date's rows, add the violating
    ids to the quarantine history, and keep rows whose id is non-NULL and not
    in it.  Dates are independent: a repeat on one date does not drop the id
    on another.  ``columns`` limits the output (and so the scan and the
    shuffle) to the columns a caller needs; the default is all 48.
    """
    marked = with_known_type(rows.where(F.col("asset_id").isNotNull()), dim)
    payload = F.struct(*[F.col(c) for c in (columns or SNAPSHOT_NAMES)])
    per_id = (marked.groupBy("snapshot_date", "asset_id")
              .agg(F.count(F.lit(1)).alias("_n"),
                   F.min(F.when(row_passes_rules(marked), 1).otherwise(0)).alias("_ok"),
                   F.any_value(payload).alias("_row"))
              .where((F.col("_n") == 1) & (F.col("_ok") == 1)))
    history = quarantine.where(F.col("asset_id").isNotNull()).select("asset_id").distinct()
    kept = per_id.join(history, "asset_id", "left_anti")
    return kept.select("_row.*")


def known_asset_ids(raw: DataFrame, dim: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Distinct ids that curation keeps for at least one snapshot date present."""
    return curated_rows(raw, dim, quarantine, ["asset_id"]).distinct()


def dedup_latest(raw: DataFrame) -> DataFrame:
    """Current version per (asset_id, snapshot_date).

    NULL ids are dropped, exact copies count once, and for each key the rows
    with the greatest ``loaded_at`` are kept (all of them when several differ).
    A first aggregate finds each key's latest load time (map-side combined, so
    a hot id is cheap).  Rows are semi-joined to it on (id, date, load time);
    identical rows share those three values, so the all-column de-duplication
    that follows reuses the join's partitioning instead of shuffling again.
    """
    rows = raw.where(F.col("asset_id").isNotNull()).select(*SNAPSHOT_NAMES)
    latest = (rows.groupBy("asset_id", "snapshot_date")
              .agg(F.max("loaded_at").alias("loaded_at")))
    current = rows.join(latest, ["asset_id", "snapshot_date", "loaded_at"], "left_semi")
    return current.dropDuplicates(SNAPSHOT_NAMES).select(*SNAPSHOT_NAMES)
