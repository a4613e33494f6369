"""Writes: retry-safe log appends with unique ids, versioned and partitioned tables."""

import datetime as dt

from pyspark.sql import functions as F

from fleetpulse import jobs
from fleetpulse.schemas import QUARANTINE_SCHEMA, SNAPSHOT_SCHEMA
from fleetpulse.session import new_workspace
from fleetpulse.sources.sinks import AppendLog, PartitionedTable, VersionedTable
from fleetpulse.warehouse import Warehouse

UTC = dt.timezone.utc


def test_append_log_ids_unique_and_retry_replaces_run(spark):
    ws = new_workspace(spark, "test")
    base = spark.createDataFrame([(5, "A", "r", None, dt.datetime(2026, 1, 1, tzinfo=UTC))], QUARANTINE_SCHEMA)
    log = AppendLog(spark, f"{ws}/log", QUARANTINE_SCHEMA, "quarantine_id", base)
    rows = spark.createDataFrame([(f"B{i}", "r", None) for i in range(50)],
                                 "asset_id string, rule_violated string, detail string").repartition(4)
    t = dt.datetime(2027, 1, 2, tzinfo=UTC)
    payload = rows.withColumn("quarantined_at", F.lit(t))
    log.append(payload, "run1")
    log.append(payload, "run1")
    log.append(payload, "run2")
    all_rows = log.read().collect()
    ids = [r["quarantine_id"] for r in all_rows]
    assert len(all_rows) == 101 and len(set(ids)) == 101 and min(ids) == 5
    assert sorted(ids)[1:51] == list(range(6, 56))


def test_versioned_table_switches_after_commit(spark):
    ws = new_workspace(spark, "test")
    base = spark.createDataFrame([(1,)], "x int")
    vt = VersionedTable(spark, f"{ws}/t", base)
    assert vt.read().count() == 1
    vt.write(spark.createDataFrame([(1,), (2,)], "x int"))
    vt.write(spark.createDataFrame([(3,)], "x int"))
    assert [r["x"] for r in vt.read().collect()] == [3] and vt.current_version() == 2


def test_partitioned_table_replaces_only_written_dates(spark, sf001):
    ws = new_workspace(spark, "test")
    pt = PartitionedTable(spark, f"{ws}/p", SNAPSHOT_SCHEMA)
    raw = spark.read.schema(SNAPSHOT_SCHEMA).parquet(f"{sf001}/fleet_snapshot.parquet")
    pt.write(raw.where("snapshot_date IN ('2026-09-01', '2026-10-01')"))
    pt.write(raw.where("snapshot_date = '2026-09-01'").limit(5))
    counts = {r["snapshot_date"].isoformat(): r["count"] for r in pt.read().groupBy("snapshot_date").count().collect()}
    assert counts["2026-09-01"] == 5
    assert counts["2026-10-01"] == raw.where("snapshot_date = '2026-10-01'").count()


def test_curate_rerun_overwrites_its_date_and_quality_retry_keeps_one_copy(spark, sf001):
    wh = Warehouse.create(spark, sf001)
    first = jobs.curate_snapshot(spark, sf001, warehouse=wh).count()
    second = jobs.curate_snapshot(spark, sf001, warehouse=wh).count()
    assert first == second == jobs.curated_snapshot(spark, sf001).count()
    given = spark.read.parquet(f"{sf001}/quarantine_log.parquet").count()
    new = jobs.dq_missing_asset_type(spark, sf001).count() + jobs.dq_invalid_utilization(spark, sf001).count() \
        + jobs.dq_duplicate_asset_id(spark, sf001).count() + jobs.dq_unknown_asset_type(spark, sf001).count()
    assert wh.quarantine_log().read().count() == given + new


def test_score_upsert_twice_gives_same_table(spark, sf001):
    wh = Warehouse.create(spark, sf001)
    a = {tuple(r) for r in jobs.score_upsert(spark, sf001, warehouse=wh).collect()}
    b = {tuple(r) for r in jobs.score_upsert(spark, sf001, warehouse=wh).collect()}
    assert a == b


def test_dimension_seed_is_idempotent(spark, sf001):
    wh = Warehouse.create(spark, sf001)
    a = sorted(tuple(r) for r in jobs.dimension_seed(spark, sf001, warehouse=wh).collect())
    b = sorted(tuple(r) for r in jobs.dimension_seed(spark, sf001, warehouse=wh).collect())
    assert a == b and len({r[0] for r in a}) == len(a)
