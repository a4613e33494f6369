"""Partitioned tables keep their rows when a write stops halfway, also under a stream."""

import datetime as dt

import pytest
from pyspark.errors import PythonException, StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetpulse import jobs
from fleetpulse.operators.curate import dedup_latest
from fleetpulse.schemas import SNAPSHOT_NAMES, SNAPSHOT_SCHEMA
from fleetpulse.session import new_workspace
from fleetpulse.sources.sinks import PartitionedTable, list_dirs, path_exists
from fleetpulse.streaming import jobs as streams
from fleetpulse.warehouse import Warehouse

SCHEMA = T.StructType([SNAPSHOT_SCHEMA[c] for c in ("asset_id", "snapshot_date", "load_batch_id")])
DAYS = [dt.date(2026, 9, 1), dt.date(2026, 10, 1), None]


@pytest.fixture
def table(spark):
    return PartitionedTable(spark, new_workspace(spark, "test") + "/t", SCHEMA, ["snapshot_date", "load_batch_id"])


def rows(spark, *found):
    return spark.createDataFrame([(name, DAYS[day], batch) for name, day, batch in found], SCHEMA)


def names(table, **options):
    return sorted(r["asset_id"] for r in table.read(**options).collect())


def test_stop_during_the_write_or_before_the_switch_changes_nothing(spark, table, monkeypatch):
    table.write(rows(spark, ("a", 0, 1), ("b", 1, 1), ("c", 2, None)))

    @F.udf("string")
    def fails(name):
        if name == "bad":
            raise ValueError("stopped")
        return name

    broken = rows(spark, ("new", 0, 1), ("bad", 1, 1)).repartition(2).withColumn("asset_id", fails("asset_id"))
    with pytest.raises(PythonException):
        table.write(broken)
    assert names(table) == ["a", "b", "c"]

    with monkeypatch.context() as patch:
        patch.setattr(table, "_switch", lambda *_: (_ for _ in ()).throw(OSError("driver lost")))
        with pytest.raises(OSError):
            table.write(rows(spark, ("new", 0, 1)), {"load_batch_id": 1})
    assert names(table) == ["a", "b", "c"]
    table.write(rows(spark, ("new", 0, 1)), {"load_batch_id": 1})
    assert names(table) == ["c", "new"]


def test_partitions_are_read_alone_and_null_values_name_one(spark, table):
    table.write(rows(spark, ("a", 0, 1), ("b", 1, 1), ("c", 2, None), ("d", 0, 2)))
    assert names(table, only=[{"snapshot_date": DAYS[0]}]) == ["a", "d"]
    assert names(table, only=[{"snapshot_date": DAYS[0], "load_batch_id": 2}, {"snapshot_date": None}]) == ["c", "d"]
    table.write(rows(spark, ("e", 2, None)))
    assert names(table) == ["a", "b", "d", "e"] and table.read().schema == SCHEMA


def test_of_two_writers_the_later_fails(spark, table):
    table.write(rows(spark, ("a", 0, 1)))
    other = PartitionedTable(spark, table.path, SCHEMA, table.partition_cols)
    started = other._manifest()
    table.write(rows(spark, ("b", 1, 1)))
    other._manifest = lambda: started
    with pytest.raises(Exception, match="exist"):
        other.write(rows(spark, ("c", 2, 1)))
    assert names(table) == ["a", "b"]


def test_superseded_files_go_one_write_later(spark, table):
    for name in "abc":
        table.write(rows(spark, (name, 0, 1)))
    first, second, third = (f"{table.path}/{d}/snapshot_date=2026-09-01/load_batch_id=1" for d in sorted(
        (d for d in list_dirs(spark, table.path) if d.startswith("commit=")),
        key=lambda d: spark.read.parquet(f"{table.path}/{d}").first()["asset_id"]))
    table.drop_superseded()
    assert [path_exists(spark, p) for p in (first, second, third)] == [False, True, True] and names(table) == ["c"]


def test_ingest_stopped_during_a_write_goes_on_without_loss(spark, sf0001, monkeypatch):
    ws = new_workspace(spark, "test")
    raw = spark.read.schema(SNAPSHOT_SCHEMA).parquet(f"{sf0001}/fleet_snapshot.parquet")
    raw.repartitionByRange(4, "loaded_at").write.parquet(f"{ws}/landing")
    switch, calls = PartitionedTable._switch, []

    def stops_once(table, number, folders):
        calls.append(number)
        if len(calls) == 3:
            raise OSError("driver lost")
        switch(table, number, folders)

    monkeypatch.setattr(PartitionedTable, "_switch", stops_once)
    run = lambda: streams.run_snapshot_ingest(spark, f"{ws}/landing", f"{ws}/current", f"{ws}/checkpoint", buckets=2)
    with pytest.raises(StreamingQueryException):
        run()
    found = run()
    expected = dedup_latest(raw).select(*SNAPSHOT_NAMES)
    assert found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty() and calls == [1, 2, 3, 3, 4]


def test_published_layers_show_loaded_extracts_and_spare_foreign_tables(spark, sf0001):
    wh = Warehouse.create(spark, sf0001)
    loaded = jobs.load_snapshot_extract(spark, sf0001, warehouse=wh)
    wh.raw().write(loaded.limit(2).withColumns({"snapshot_date": F.lit(None).cast("date"), "load_batch_id": F.lit(2).cast("long")}))
    for _ in range(2):
        found = jobs.publish_layers(spark, sf0001, warehouse=wh)
    assert found.select("layer").distinct().count() == 7
    landed = spark.read.parquet(f"{sf0001}/fleet_snapshot.parquet").count()
    seen = spark.table("raw.fleet_health_snapshot")
    assert seen.count() == landed + loaded.count() + 2 and loaded.count() > 0
    stamped = seen.where("snapshot_date = '2027-01-01' and load_batch_id = 1")
    assert stamped.select(loaded.columns).exceptAll(loaded).isEmpty() and stamped.count() == loaded.count()

    spark.sql("DROP TABLE models.model_card")
    spark.sql("CREATE TABLE models.model_card USING parquet AS SELECT 1 AS theirs")
    with pytest.raises(ValueError, match="models.model_card"):
        jobs.publish_layers(spark, sf0001, warehouse=wh)
    assert spark.table("models.model_card").first()["theirs"] == 1
    spark.sql("DROP TABLE models.model_card")
