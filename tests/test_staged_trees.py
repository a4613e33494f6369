"""The first trees of one fit serve as the model of a shorter fit."""

import pytest

from fleetpulse import jobs
from fleetpulse.ml import training as tr, tree_paths
from fleetpulse.ml.matrix import labelled
from fleetpulse.ml.registry import stored_model
from fleetpulse.warehouse import Warehouse


@pytest.fixture(scope="module")
def features(spark, sf001):
    return jobs.feature_table(spark, sf001).checkpoint()


def test_tuning_chooses_by_validation_and_stores_the_chosen_trees(spark, sf001, features):
    wh = Warehouse.create(spark, sf001)
    rows = jobs.tune_boosted_trees(spark, sf001, depths=(2, 3), trees=(3, 6), version="tuned", warehouse=wh).collect()
    assert [(r["max_depth"], r["n_trees"]) for r in rows] == [(2, 3), (2, 6), (3, 3), (3, 6)]
    best = max(rows, key=lambda r: (r["validation_auc"], -r["n_trees"], -r["max_depth"]))
    assert [r for r in rows if r["chosen"]] == [best]
    alone = tr.train(features, tr.GBT, "t", {"n_estimators": best["n_trees"], "max_depth": best["max_depth"]}, eval_split="validation")
    assert best["validation_auc"] == pytest.approx(alone.metrics["auc"]) and best["validation_rows"] == alone.test_rows
    assert stored_model(spark, wh, "tuned").stages[-1].getNumTrees == best["n_trees"]
    card = wh.model_cards().read().where("model_version = 'tuned'").first()
    assert f'"n_estimators": {best["n_trees"]}' in card["hyperparameters"]


def test_contributions_add_up_to_the_score(spark, features):
    model = tr.train(features, tr.GBT, "t", {"n_estimators": 5, "max_depth": 4})
    found = tree_paths.score_contributions(features, model)
    rows = found.collect()
    assert len(rows) == features.count()
    assert all(sum(r["contributions"].values(), r["base"]) == pytest.approx(r["margin"]) for r in rows)
    known = set(features.columns) | {tree_paths.HASHED}
    assert set(rows[0]["contributions"]) <= known and "failure_within_30d" not in rows[0]["contributions"]
    assert len({round(r["margin"], 6) for r in rows}) > 10
    tops = {r["asset_id"]: r for r in tree_paths.strongest(found, 1).collect()}
    for r in rows:
        best = max(r["contributions"].values())
        assert (best <= 0 and r["asset_id"] not in tops) or tops[r["asset_id"]]["contribution"] == best
    assert tree_paths.score_contributions(features.where("asset_id is null"), model).isEmpty()
