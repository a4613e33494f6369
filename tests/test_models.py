"""Model laws: leak-free inputs, repeatability, quality on held-out rows, saved models."""

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from fleetpulse import jobs
from fleetpulse.ml import training as tr
from fleetpulse.ml.matrix import feature_columns
from fleetpulse.schemas import NON_FEATURE_COLUMNS
from fleetpulse.session import new_workspace


def test_feature_inputs_exclude_leaks(spark, sf001):
    numeric, categorical = feature_columns(jobs.feature_table(spark, sf001))
    assert not set(numeric + categorical) & set(NON_FEATURE_COLUMNS)
    assert "fault_codes_z_within_type" in numeric and "asset_class" in categorical


def test_training_matrix_shape(spark, sf001):
    m = jobs.training_matrix(spark, sf001)
    sizes = m.select(F.size("features").alias("n")).distinct().collect()
    assert len(sizes) == 1
    bad = m.where(F.exists("features", lambda x: x.isNull() | F.isnan(x))).count()
    assert bad == 0 and m.where(F.col("label").isNull()).count() == 0


def test_random_holdout_depends_only_on_id_and_seed(spark, sf001):
    a = {r["asset_id"]: r["is_holdout"] for r in jobs.random_holdout(spark, sf001).collect()}
    b = {r["asset_id"]: r["is_holdout"] for r in jobs.random_holdout(spark, sf001).collect()}
    c = {r["asset_id"]: r["is_holdout"] for r in jobs.random_holdout(spark, sf001, seed=7).collect()}
    n = len(a)
    share = sum(a.values()) / n
    assert a == b and a != c and abs(share - 0.15) <= 4 * (0.1275 / n) ** 0.5


def test_logistic_svm_and_net_quality(spark, sf001):
    features = jobs.feature_table(spark, sf001)
    for alg, floor in ((tr.LOGISTIC, 0.70), (tr.SVM, 0.65), (tr.NEURAL_NET, 0.65)):
        m = tr.train(features, alg, f"t_{alg}")
        assert m.test_rows >= 200 and m.metrics["auc"] >= floor, (alg, m.metrics)


def test_saved_model_scores_identically(spark, sf001):
    features = jobs.feature_table(spark, sf001)
    m = tr.train(features, tr.LOGISTIC, "t_saved")
    path = new_workspace(spark, "test") + "/model"
    m.model.write().overwrite().save(path)
    again = PipelineModel.load(path)
    a = {r["asset_id"]: r["p"] for r in tr.score(m.model, features, m.numeric_inputs).select("asset_id", "p").collect()}
    b = {r["asset_id"]: r["p"] for r in tr.score(again, features, m.numeric_inputs).select("asset_id", "p").collect()}
    assert a == b and all(0.0 <= v <= 1.0 for v in a.values())


def test_top_contributing_feature_names_model_inputs(spark, sf001):
    tops = jobs.top_contributing_feature(spark, sf001)
    numeric, _ = feature_columns(jobs.feature_table(spark, sf001))
    names = {r["top_contributing_feature"] for r in tops.collect()} - {None}
    assert names and names <= set(numeric)
