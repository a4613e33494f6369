"""Exact figures, reruns and stored models, on small rows made up for the tests."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetpulse import jobs
from fleetpulse.functions.json_fields import json_number
from fleetpulse.ml import training as tr
from fleetpulse.ml.registry import register_model
from fleetpulse.operators import monitoring as mon
from fleetpulse.operators import reports
from fleetpulse.plans.refresh import monthly_refresh
from fleetpulse.schemas import SNAPSHOT_SCHEMA
from fleetpulse.session import new_workspace
from fleetpulse.sources.extract import read_csv_lines
from fleetpulse.sources.sinks import PartitionedTable
from fleetpulse.warehouse import Warehouse

UTC = dt.timezone.utc
NOW = dt.datetime(2027, 1, 2, tzinfo=UTC)


def test_means_are_exact_for_any_size_and_type(spark):
    rows = spark.createDataFrame([(10_000_000, 0.4, "x"), (10_000_000, 0.4, "y"), (10_000_000, -0.3, "z")],
                                 "big long, small double, word string")
    got = {r[0]: r[1] for r in mon.feature_means(rows, ["big", "small", "word", "none"]).collect()}
    assert got == {"big": Decimal("10000000"), "small": Decimal("0.166666666667"), "word": None, "none": None}


def test_drift_is_rounded_once(spark):
    means = spark.createDataFrame([("a", Decimal("115.00499996")), ("b", Decimal("84.995")), ("c", Decimal("1"))],
                                  "feature_name string, current_mean decimal(24,12)")
    base = spark.createDataFrame([("a", Decimal(100)), ("b", Decimal(100)), ("c", Decimal(0)), ("d", None)],
                                 "feature_name string, baseline_mean decimal(24,12)")
    got = {r["feature_name"]: (r["pct_change"], r["drift_flag"]) for r in mon.drift_rows(means, base).collect()}
    assert got == {"a": (Decimal("15.00"), False), "b": (Decimal("-15.01"), True), "c": (None, None), "d": (None, None)}


def test_mean_probability_is_rounded_once(spark):
    p = [Decimal("0.12345")] * 99_999 + [Decimal("0.12346")] * 99_998  # a mean just under 0.123455
    scores = spark.createDataFrame([(x, "High", "r", "t") for x in p],
                                   "predicted_probability decimal(6,5), risk_tier string, region string, asset_type string")
    assert mon.prediction_distribution(scores, NOW).first()["avg_probability"] == Decimal("0.12345")
    near = scores.withColumn("predicted_probability", F.lit(Decimal("0.12345")).cast("decimal(6,5)"))
    assert reports.risk_tier_summary(near).first()["avg_predicted_probability"] == Decimal("0.1235")
    assert reports.risk_tier_summary(near.union(near.limit(1).withColumn(
        "predicted_probability", F.lit(Decimal("0.12344")).cast("decimal(6,5)")))).first()[4] == Decimal("0.1234")


@pytest.mark.parametrize("text, value", [
    ('{"train":{"recall":"n/a"},"recall":0.9}', 0.9), ('{"recall":0.9} x', None), ('{"recall":"0.9"}', None), ('{"recall":1}', 1.0),
    ('{"recall":true}', None), ('{"a":1},{"recall":1}', None), ('{"test":{"recall":1}}', None), ("note", None), (None, None),
    ('{"recall":9.1e-1}', 0.91), ('{"recall":null}', None)])
def test_json_number(spark, text, value):
    assert spark.createDataFrame([(text,)], "d string").select(json_number(F.col("d"), "recall")).first()[0] == value


def test_rerun_clears_the_partitions_it_names(spark):
    schema = T.StructType([SNAPSHOT_SCHEMA[c] for c in ("asset_id", "snapshot_date", "load_batch_id")])
    table = PartitionedTable(spark, new_workspace(spark, "test") + "/t", schema, ["snapshot_date", "load_batch_id"])
    days = [dt.date(2026, 9, 1), dt.date(2026, 10, 1)]
    row = lambda name, day, batch: spark.createDataFrame([(name, days[day], batch)], schema)
    table.write(row("a", 0, 1), {"load_batch_id": 1})
    table.write(row("b", 0, 2), {"load_batch_id": 2})
    table.write(row("c", 1, 1), {"load_batch_id": 1})
    assert sorted(r["asset_id"] for r in table.read().collect()) == ["b", "c"]
    table.write(row("c", 1, 1).limit(0), {"load_batch_id": 1})
    assert [tuple(r) for r in table.read().collect()] == [("b", days[0], 2)]


def test_reviews_are_added_once(spark, sf0001):
    wh = Warehouse.create(spark, sf0001)
    first = jobs.review_feedback_capture(spark, sf0001, wh).count()
    log = wh.path("predictions/human_review_feedback")
    spark.read.parquet(log).limit(1).withColumn("review_id", F.lit(-1).cast("long")).write.mode("append").parquet(log)
    assert jobs.review_feedback_capture(spark, sf0001, wh).count() == first
    assert spark.read.parquet(log).count() == first + 1


def test_large_files_are_numbered_across_blocks(spark):
    folder = new_workspace(spark, "test") + "/csv"
    spark.range(30_000).repartition(1).selectExpr("concat('line ', id, '\r')").write.text(folder)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        lines = read_csv_lines(spark, folder)
        assert spark.read.text(folder).rdd.getNumPartitions() > 1
        rows = lines.orderBy("line_no").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    text = "".join(r["value"] for r in spark.read.text(folder, wholetext=True).collect())
    assert [r["line_no"] for r in rows] == list(range(1, 30_001))
    assert [r["line"] for r in rows] == text.split("\n")[:-1]


def test_trees_do_not_depend_on_how_rows_arrive(spark, sf001):
    features = jobs.feature_table(spark, sf001).checkpoint()
    few = {"n_estimators": 4}
    fits = [tr.train(features.repartition(n, F.rand(n)), tr.GBT, "t", few) for n in (2, 5)]
    assert fits[0].model.stages[-1].toDebugString.split("\n")[1:] == fits[1].model.stages[-1].toDebugString.split("\n")[1:]
    assert fits[0].metrics["auc"] >= 0.70


def test_scores_use_the_stored_version(spark, sf001):
    wh = Warehouse.create(spark, sf001)
    features = jobs.feature_table(spark, sf001).checkpoint()
    for version, strength in (("weak", 10.0), ("strong", 0.001)):
        model = tr.train(features, tr.LOGISTIC, version, {"reg_param": strength})
        register_model(spark, wh, model, dt.date(2026, 9, 1), NOW)
    spread = {}
    for version in ("weak", "strong"):
        scores = jobs.score_fleet(spark, sf001, version=version, warehouse=wh).where(F.col("model_version") == version)
        spread[version] = scores.agg(F.stddev("predicted_probability")).first()[0]
    assert spread["weak"] < 0.5 * spread["strong"]
    views = jobs.publish_layers(spark, sf001, snapshot_date="2026-10-01", warehouse=wh)
    assert views.where("layer = 'bi'").count() == 5
    seen = spark.table("bi.asset_risk_overview")
    assert seen.count() == seen.select("asset_id").distinct().count()
    assert not seen.where("model_version = 'strong'").isEmpty()


def test_refresh_stops_when_nothing_loads(spark, sf0001):
    folder = new_workspace(spark, "test") + "/tables"
    lines = spark.read.parquet(f"{sf0001}/extract_lines.parquet")
    lines.withColumn("line", F.when(F.col("line_no") == 1, "bad").otherwise(F.col("line"))).write.parquet(
        f"{folder}/extract_lines.parquet")
    spark.read.parquet(f"{sf0001}/asset_type_dim.parquet").write.parquet(f"{folder}/asset_type_dim.parquet")
    wh = Warehouse.create(spark, folder)
    with pytest.raises(ValueError):
        monthly_refresh(spark, folder, wh, dt.date(2027, 1, 1), NOW)
    assert wh.raw().read().isEmpty() and wh.curated().read().isEmpty()
    assert not wh.extract_rejects().read().isEmpty()
