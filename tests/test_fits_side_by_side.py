"""Jobs that fit several models fit them at the same time, not one after another."""

import threading

import pytest

from fleetpulse import jobs
from fleetpulse.ml import training as tr


@pytest.fixture
def fits(monkeypatch):
    """Names of the fitted models.  Each fit waits for a second one and then grows two small trees."""
    both, fit, names = threading.Barrier(2, timeout=120), tr.train, []

    def train(features, algorithm, version, params=None, **more):
        both.wait()
        names.append(version)
        return fit(features, algorithm, version, {**(params or {}), "n_estimators": 2, "max_depth": 2}, **more)
    monkeypatch.setattr(tr, "train", train)
    monkeypatch.setattr(jobs, "_FITTED", {})
    return names


def test_retraining(spark, sf001, fits):
    rows = jobs.retrain_model(spark, sf001).collect()
    assert sorted(fits) == ["gbt_retrained", "gbt_retrained_previous"]
    assert [r["model_version"] for r in rows] == ["previous", "current"] and rows[0]["test_rows"] == rows[1]["test_rows"] > 0


def test_retraining_on_corrections(spark, sf001, fits):
    rows = jobs.retrain_with_feedback(spark, sf001).collect()
    assert sorted(fits) == ["gbt_feedback", "observed"]
    assert [r["label_source"] for r in rows] == ["observed", "feedback"]


def test_tuning(spark, sf001, fits):
    rows = jobs.tune_boosted_trees(spark, sf001, depths=(1, 2), trees=(1, 2)).collect()
    assert len(fits) == 2
    assert [(r["max_depth"], r["n_trees"]) for r in rows] == [(1, 1), (1, 2), (2, 1), (2, 2)]
