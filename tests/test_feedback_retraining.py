"""Retraining on reviewers' corrections, with a few trees only."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from fleetpulse import jobs
from fleetpulse.warehouse import Warehouse

FEW_TREES = {"n_estimators": 3, "max_depth": 3}


def with_reviews(data_dir, target, asset_ids):
    """The same tables with one more made-up review for each of the assets."""
    for name in os.listdir(data_dir):
        if name != "review_feedback.parquet":
            os.symlink(f"{data_dir}/{name}", target / name)
    given = pq.read_table(f"{data_dir}/review_feedback.parquet")
    first = given.slice(0, 1).to_pylist()[0]
    rows = [{**first, "review_id": 10**9 + i, "asset_id": a, "reviewer_override_class": 1} for i, a in enumerate(asset_ids)]
    pq.write_table(pa.concat_tables([given, pa.Table.from_pylist(rows, given.schema)]), target / "review_feedback.parquet")
    return str(target)


def test_reviews_change_only_what_is_learned_from(spark, sf001, tmp_path):
    features = jobs.feature_table(spark, sf001).select("asset_id", "data_split", "failure_within_30d")
    split = {r["asset_id"]: r for r in features.collect()}
    wh = Warehouse.create(spark, sf001)
    cards = wh.model_cards().read().count()
    result = {r["label_source"]: r for r in jobs.retrain_with_feedback(spark, sf001, params=FEW_TREES, warehouse=wh).collect()}

    labels = jobs.feedback_labels(spark, sf001).collect()
    train = [r for r in labels if split[r["asset_id"]]["data_split"] == "train" and r["training_label"] is not None]
    assert result["feedback"]["train_rows"] == len(train)
    assert result["feedback"]["relabelled_rows"] == sum(r["training_label"] != r["failure_within_30d"] for r in train) > 0
    assert result["observed"]["relabelled_rows"] == 0
    assert result["observed"]["test_rows"] == result["feedback"]["test_rows"] > 0
    assert os.listdir(wh.path("models/registry").removeprefix("file:")) == ["gbt_feedback"]
    assert wh.model_cards().read().where(F.col("model_version") == "gbt_feedback").count() == 1
    assert wh.model_cards().read().count() == cards + 1

    tested = [a for a, r in split.items() if r["data_split"] == "test"][:50]
    more = with_reviews(sf001, tmp_path, tested)
    again = {r["label_source"]: r for r in jobs.retrain_with_feedback(spark, more, params=FEW_TREES).collect()}
    assert again == result
