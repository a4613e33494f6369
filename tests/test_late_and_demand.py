"""Reprocessing of late snapshots, demand forecasts and model decay."""

import datetime as dt

from pyspark.sql import functions as F

from fleetpulse import jobs
from fleetpulse.operators import demand
from fleetpulse.sources.tables import Tables
from fleetpulse.warehouse import Warehouse


def test_reprocessing_replaces_only_late_snapshots(spark, sf0001):
    wh = Warehouse.create(spark, sf0001)
    for date in ("2026-09-01", "2026-12-01"):
        jobs.curate_snapshot(spark, sf0001, date, warehouse=wh)
    untouched = wh.curated().read().where("snapshot_date = '2026-12-01'")
    expected = sorted(r["asset_id"] for r in untouched.collect())
    first = jobs.reprocess_late_snapshots(spark, sf0001, warehouse=wh).collect()
    logged = wh.quarantine_log().read().count()
    again = jobs.reprocess_late_snapshots(spark, sf0001, run_time="2027-01-03T00:00:00Z", warehouse=wh).collect()
    assert sorted(first) == sorted(again) and wh.quarantine_log().read().count() == logged
    curated = {r["snapshot_date"]: r["count"] for r in wh.curated().read().groupBy("snapshot_date").count().collect()}
    assert all(curated.get(r["snapshot_date"], 0) == r["curated_rows"] for r in first)
    assert dt.date(2026, 12, 1) not in {r["snapshot_date"] for r in first}
    assert sorted(r["asset_id"] for r in wh.curated().read().where("snapshot_date = '2026-12-01'").collect()) == expected


def test_forecast_matches_later_demand(spark, sf001):
    start = dt.date(2001, 10, 1)
    t = Tables(spark, sf001)
    regions = demand.supplier_regions(t.read("supplier"), t.read("nation"), t.read("region"))
    rows = jobs.demand_forecast(spark, sf001).where("horizon_days = 30")
    until = demand.daily_demand(t.read("lineitem"), regions, start + dt.timedelta(days=30))
    actual = until.where(F.col("day") >= F.lit(start)).groupBy("item", "region").agg(F.sum("units").alias("actual"))
    both = rows.join(actual, ["item", "region"], "left").na.fill(0.0, ["actual"])
    expected, mean = F.col("forecast_units"), F.col("history_units") * 30 / 730
    error = lambda guess: F.sum((guess - F.col("actual")) ** 2)
    found = both.agg(F.sum(expected).alias("sum"), F.sum("actual").alias("actual"), error(expected).alias("error"),
                     error(mean).alias("plain"), F.min("safety_stock_units").alias("least"),
                     F.avg((F.col("actual") <= expected + F.col("safety_stock_units")).cast("int")).alias("covered")).first()
    assert abs(found["sum"] / found["actual"] - 1) < 0.25 and found["error"] <= 1.1 * found["plain"]
    assert found["least"] >= 0 and found["covered"] > 0.93, found


def test_odd_order_lines(spark):
    day = dt.datetime(2001, 9, 1)
    schema = "l_orderkey long, l_partkey long, l_suppkey long, l_quantity double, l_shipdate timestamp"
    lines = spark.createDataFrame(
        [(1, 1, 9, 5.0, day), (1, 1, 9, 5.0, day), (2, 1, None, 2.0, day), (3, None, 9, 1.0, day), (4, 2, 9, float("nan"), day),
         (5, 2, 9, float("inf"), day), (6, 2, 9, -1.0, day), (7, 2, 9, 3.0, None), (8, 3, 9, 4.0, dt.datetime(2001, 10, 1)),
         (9, 4, 9, 4.0, dt.datetime(1995, 1, 1))], schema)
    regions = spark.createDataFrame([(9, "ASIA")], "s_suppkey long, region string")
    start = dt.date(2001, 10, 1)
    rows = demand.forecast(demand.daily_demand(lines, regions, start), start).collect()
    assert {(r["item"], r["region"], r["history_units"]) for r in rows} == {(1, "ASIA", 5.0), (1, None, 2.0), (4, "ASIA", 0.0)}
    assert len(rows) == 9 and all(r["forecast_units"] >= 0 and r["safety_stock_units"] >= 0 for r in rows)
    assert demand.forecast(demand.daily_demand(lines.limit(0), regions, start), start).collect() == []
