"""Data-quality rules on raw snapshot rows.

Four rules, each producing ``(asset_id, rule_violated, detail)`` rows:

* completeness - NULL ``asset_type`` → ``missing_asset_type``
* validity     - ``utilization_rate_pct`` outside [0, 100] → ``invalid_utilization_pct``
* uniqueness   - an ``asset_id`` on two or more rows → ``duplicate_asset_id`` (once per id)
* referential  - ``asset_type`` not in the dimension (NULL included) → ``unknown_asset_type``

The three row rules are evaluated in one scan: each row builds an array of its
violations and ``inline`` expands the non-NULL entries.  The uniqueness rule is
an aggregate whose partial (map-side) stage collapses a hot id before the
shuffle, so an id carrying a third of all rows costs one row per map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.operators.common import bounded_broadcast
from fleetpulse.schemas import PERCENT_COLUMNS

MISSING_TYPE = "missing_asset_type"
INVALID_UTILIZATION = "invalid_utilization_pct"
DUPLICATE_ID = "duplicate_asset_id"
UNKNOWN_TYPE = "unknown_asset_type"
RULES = (MISSING_TYPE, INVALID_UTILIZATION, DUPLICATE_ID, UNKNOWN_TYPE)

VIOLATION_COLUMNS = ["asset_id", "rule_violated", "detail"]


def out_of_range(c: Column, lo: float = 0, hi: float = 100) -> Column:
    """True when c is below lo or above hi; NULL and the bounds themselves pass."""
    return F.coalesce((c < F.lit(lo)) | (c > F.lit(hi)), F.lit(False))


def with_known_type(rows: DataFrame, dim: DataFrame) -> DataFrame:
    """Add ``_known_type``: the row's asset_type exactly matches a dimension row."""
    known = bounded_broadcast(dim.select(F.col("asset_type").alias("_dim_type")).distinct()
                              .withColumn("_known_type", F.lit(True)))
    return (rows.join(known, rows["asset_type"] == known["_dim_type"], "left")
            .withColumn("_known_type", F.coalesce(F.col("_known_type"), F.lit(False)))
            .drop("_dim_type"))


def missing_type_violations(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("asset_type").isNull()).select(
        "asset_id", F.lit(MISSING_TYPE).alias("rule_violated"),
        F.lit("asset_type is null").alias("detail"))


def invalid_utilization_violations(rows: DataFrame) -> DataFrame:
    u = F.col("utilization_rate_pct")
    return rows.where(out_of_range(u)).select(
        "asset_id", F.lit(INVALID_UTILIZATION).alias("rule_violated"),
        u.cast("string").alias("detail"))


def unknown_type_violations(rows: DataFrame, dim: DataFrame) -> DataFrame:
    return with_known_type(rows, dim).where(~F.col("_known_type")).select(
        "asset_id", F.lit(UNKNOWN_TYPE).alias("rule_violated"),
        F.col("asset_type").alias("detail"))


def duplicate_id_violations(rows: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per asset_id (NULL ids grouped together) seen on two or more rows,
    counted apart for each value of the ``carry`` columns."""
    return (rows.groupBy("asset_id", *carry).agg(F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") > 1)
            .select("asset_id", *carry, F.lit(DUPLICATE_ID).alias("rule_violated"),
                    F.lit("count>1").alias("detail")))


def row_rule_violations(rows: DataFrame, dim: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """The three row rules in one pass over ``rows``; ``carry`` columns are kept
    after ``asset_id`` on each violation row."""
    marked = with_known_type(rows, dim)
    u = F.col("utilization_rate_pct")
    checks = F.array(
        F.when(F.col("asset_type").isNull(),
               F.struct(F.lit(MISSING_TYPE).alias("rule_violated"),
                        F.lit("asset_type is null").alias("detail"))),
        F.when(out_of_range(u),
               F.struct(F.lit(INVALID_UTILIZATION).alias("rule_violated"),
                        u.cast("string").alias("detail"))),
        F.when(~F.col("_known_type"),
               F.struct(F.lit(UNKNOWN_TYPE).alias("rule_violated"),
                        F.col("asset_type").alias("detail"))),
    )
    found = F.filter(checks, lambda x: x.isNotNull())
    return (marked.select("asset_id", *carry, F.inline(found))
            .select("asset_id", *carry, "rule_violated", "detail"))


def quality_violations(rows: DataFrame, dim: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """All four rules on the rows of one snapshot, or of several with their date in ``carry``."""
    return row_rule_violations(rows, dim, carry).unionByName(duplicate_id_violations(rows, carry))


def percent_range_violations(rows: DataFrame, columns: list[str] = PERCENT_COLUMNS) -> DataFrame:
    """The 0-100 rule on several percentage columns in one scan.

    Output: (asset_id, snapshot_date, column_name, value) per offending cell.
    """
    cells = F.array(*[
        F.when(out_of_range(F.col(c)),
               F.struct(F.lit(c).alias("column_name"),
                        F.col(c).cast("decimal(5,1)").alias("value")))
        for c in columns])
    return (rows.select("asset_id", "snapshot_date", F.inline(F.filter(cells, lambda x: x.isNotNull())))
            .select("asset_id", "snapshot_date", "column_name", "value"))


def recent_rule_counts(log: DataFrame, now, lookback_seconds: int = 3600,
                       include_now: bool = True) -> DataFrame:
    """Count log entries per rule with quarantined_at in (now - lookback, now]."""
    t = F.lit(now).cast("timestamp")
    start = t - F.make_dt_interval(secs=F.lit(lookback_seconds))
    cond = F.col("quarantined_at") > start
    if include_now:
        cond = cond & (F.col("quarantined_at") <= t)
    return (log.where(cond).groupBy("rule_violated")
            .agg(F.count(F.lit(1)).alias("violation_count")))


def quarantine_summary(log: DataFrame) -> DataFrame:
    """All-time count and last time seen per rule."""
    return log.groupBy("rule_violated").agg(
        F.count(F.lit(1)).alias("violation_count"),
        F.max("quarantined_at").alias("last_seen"))


def key_check(raw: DataFrame) -> DataFrame:
    """Per snapshot date: repeated ids, NULL ids and NULL types, 0 when clean."""
    per_id = (raw.groupBy("snapshot_date", "asset_id")
              .agg(F.count(F.lit(1)).alias("_n"),
                   F.count_if(F.col("asset_type").isNull()).alias("_null_types")))
    per_date = per_id.groupBy("snapshot_date").agg(
        F.count_if(F.col("asset_id").isNotNull() & (F.col("_n") > 1)).cast("long").alias("duplicate_key"),
        F.sum(F.when(F.col("asset_id").isNull(), F.col("_n")).otherwise(0)).cast("long").alias("null_asset_id"),
        F.sum("_null_types").cast("long").alias("null_asset_type"))
    return (per_date.select(
        "snapshot_date",
        F.inline(F.array(
            F.struct(F.lit("duplicate_key").alias("check_name"), F.col("duplicate_key").alias("violations")),
            F.struct(F.lit("null_asset_id").alias("check_name"), F.col("null_asset_id").alias("violations")),
            F.struct(F.lit("null_asset_type").alias("check_name"), F.col("null_asset_type").alias("violations")),
        ))))


def scorecard_by_snapshot(raw: DataFrame, dim: DataFrame) -> DataFrame:
    """Per snapshot date: rows, rule hits and clean rows, each date on its own.

    One shuffle: rows are first reduced to one row per (date, id) carrying
    the id's row count and rule-hit counts, then to one row per date.
    """
    marked = with_known_type(raw, dim)
    u = F.col("utilization_rate_pct")
    per_id = marked.groupBy("snapshot_date", "asset_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("asset_type").isNull()).alias("_missing"),
        F.count_if(out_of_range(u)).alias("_invalid"),
        F.count_if(~F.col("_known_type")).alias("_unknown"))
    clean_id = (F.col("asset_id").isNotNull() & (F.col("_n") == 1) & (F.col("_missing") == 0)
                & (F.col("_invalid") == 0) & (F.col("_unknown") == 0))
    return per_id.groupBy("snapshot_date").agg(
        F.sum("_n").cast("long").alias("raw_rows"),
        F.sum(F.when(F.col("asset_id").isNull(), F.col("_n")).otherwise(0)).cast("long").alias("null_id_rows"),
        F.sum("_missing").cast("long").alias("missing_type_rows"),
        F.sum("_invalid").cast("long").alias("invalid_util_rows"),
        F.count_if(F.col("asset_id").isNotNull() & (F.col("_n") > 1)).cast("long").alias("duplicate_ids"),
        F.sum("_unknown").cast("long").alias("unknown_type_rows"),
        F.sum(F.when(clean_id, F.col("_n")).otherwise(0)).cast("long").alias("clean_rows"))
