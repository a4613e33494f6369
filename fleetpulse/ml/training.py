"""Train, evaluate, save and score the failure classifiers.

Each algorithm is fitted on labelled ``train`` rows of the feature table and
evaluated on labelled ``test`` rows.  The fitted preparation and classifier are
saved together as one ``PipelineModel`` under its version, so scoring applies
exactly the training encoding.  Training rows are cached while fitting
(all fits pass over them many times).

Algorithms:

* ``gradient_boosted_trees`` - the main model (300 trees, depth 6, rate 0.05,
  row and feature sampling 0.8)
* ``logistic_regression`` - L2-penalised challenger; coefficients are kept per
  input name; fitted by Newton's method
* ``linear_svm`` - linear SVM whose margin is calibrated to a probability by a
  one-feature logistic regression fitted on the train rows (Platt scaling)
* ``neural_net`` - standardised inputs into a small feed-forward network
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field, replace

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LinearSVC, LogisticRegression, MultilayerPerceptronClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.ml import boosting, logistic
from fleetpulse.ml.matrix import FEATURES, feature_columns, fit_preparation, labelled, numeric_inputs, vector_slot_names

GBT = "gradient_boosted_trees"
LOGISTIC = "logistic_regression"
SVM = "linear_svm"
NEURAL_NET = "neural_net"

ROWS_PER_PARTITION = 50_000

DEFAULT_GBT_PARAMS = {"n_estimators": 300, "max_depth": 6, "learning_rate": 0.05,
                      "subsample": 0.8, "colsample": 0.8}


@dataclass
class TrainedModel:
    version: str
    algorithm: str
    model: PipelineModel
    params: dict
    train_rows: int
    test_rows: int
    metrics: dict = field(default_factory=dict)
    coefficients: dict | None = None
    numeric_inputs: list[str] = field(default_factory=list)
    train_means: dict = field(default_factory=dict)


def _classifier_stages(algorithm: str, params: dict):
    if algorithm == LOGISTIC:
        reg = float(params.get("reg_param", 0.01))
        if reg <= 0:
            raise ValueError("the L2 strength must be positive")
        return [LogisticRegression(featuresCol=FEATURES, labelCol="label", regParam=reg,
                                   elasticNetParam=0.0, standardization=True, maxIter=200)]
    if algorithm == SVM:
        return [LinearSVC(featuresCol=FEATURES, labelCol="label", regParam=float(params.get("reg_param", 0.01)),
                          maxIter=200, rawPredictionCol="svm_margin", predictionCol="svm_class"),
                VectorSlicer(inputCol="svm_margin", outputCol="margin_vec", indices=[1]),
                LogisticRegression(featuresCol="margin_vec", labelCol="label", regParam=0.0, maxIter=100)]
    if algorithm == NEURAL_NET:
        return [StandardScaler(inputCol=FEATURES, outputCol="scaled", withMean=True, withStd=True)]
    raise ValueError(f"unknown algorithm {algorithm!r}")


def probability_of_failure(scored: DataFrame, out: str = "p") -> DataFrame:
    return scored.withColumn(out, vector_to_array(F.col("probability"))[1])


def evaluate(scored: DataFrame, p_col: str = "p") -> dict:
    """AUC plus accuracy, precision and recall of class 1 at the 0.5 cut
    (probability rounded half to even), over labelled rows of ``scored``."""
    cls = F.bround(F.col(p_col), 0)
    y = F.col("label")
    agg = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(cls == y).alias("hits"),
        F.count_if((cls == 1) & (y == 1)).alias("tp"),
        F.count_if(cls == 1).alias("pp"),
        F.count_if(y == 1).alias("ap")).first()
    n = agg["n"]
    distinct_labels = scored.select("label").distinct().count()
    auc = None
    if n and distinct_labels == 2:
        auc = BinaryClassificationEvaluator(rawPredictionCol=p_col, labelCol="label",
                                            metricName="areaUnderROC").evaluate(scored)
    return {
        "auc": auc,
        "accuracy": (agg["hits"] / n) if n else None,
        "precision": (agg["tp"] / agg["pp"]) if agg["pp"] else None,
        "recall": (agg["tp"] / agg["ap"]) if agg["ap"] else None,
    }


def train(features: DataFrame, algorithm: str, version: str, params: dict | None = None,
          seed: int = 42, eval_split: str = "test") -> TrainedModel:
    """Fit ``algorithm`` on labelled train rows and evaluate on ``eval_split`` rows."""
    params = dict(params or {})
    if algorithm == GBT:
        params = {**DEFAULT_GBT_PARAMS, **params}
    prep, numeric, means = fit_preparation(features)
    rows = labelled(features)
    train_in = prep.transform(numeric_inputs(rows.where(F.col("data_split") == "train"), numeric))
    n_train = train_in.count()
    # Partitions and row order follow from the ids and the number of rows alone, so any cluster
    # fits the same model.
    parts = n_train // ROWS_PER_PARTITION + 1  # fitting runs many short jobs, so few rows take few tasks
    key = F.xxhash64("asset_id", "snapshot_date").alias("row_key")
    train_rows = (train_in.select("asset_id", "snapshot_date", "label", FEATURES).repartition(parts, "asset_id")
                  .sortWithinPartitions("asset_id", "snapshot_date").select("label", FEATURES, key).cache())
    train_rows.count()
    if algorithm == LOGISTIC and "reg_param" not in params:
        params["reg_param"] = 1.0 / max(n_train, 1) * 10
    fitted = []
    if algorithm == GBT:
        fitted.append(boosting.fit(train_rows, int(params["n_estimators"]), int(params["max_depth"]), float(params["learning_rate"]),
                                   float(params["subsample"]), float(params["colsample"]), seed))
    stages = [] if algorithm == GBT else _classifier_stages(algorithm, params)
    current = train_rows
    for st in stages:
        if algorithm == LOGISTIC:
            m = logistic.fit(current, st)
        else:
            m = st.fit(current) if hasattr(st, "fit") else st
        current = m.transform(current)
        fitted.append(m)
    if algorithm == NEURAL_NET:
        size = len(train_rows.first()[FEATURES]) if n_train else 1
        layers = [size] + list(params.get("hidden_layers", [16, 8])) + [2]
        mlp = MultilayerPerceptronClassifier(featuresCol="scaled", labelCol="label", layers=layers,
                                             maxIter=int(params.get("max_iter", 200)), seed=seed)
        fitted.append(mlp.fit(current))
        params["layers"] = layers
    model = PipelineModel(stages=list(prep.stages) + fitted)
    train_rows.unpersist()

    n_test, metrics = _evaluate_split(model, rows, numeric, eval_split)

    coefficients = None
    if algorithm == LOGISTIC:
        lr = fitted[-1]
        slots = vector_slot_names(prep.transform(numeric_inputs(rows.limit(1), numeric)))
        coefficients = dict(zip(slots, [float(c) for c in lr.coefficients]))
    return TrainedModel(version, algorithm, model, params, n_train, n_test, metrics,
                        coefficients, numeric, means)


def _evaluate_split(model: PipelineModel, labelled_rows: DataFrame, numeric: list[str], split: str):
    test = labelled_rows.where(F.col("data_split") == split)
    scored = probability_of_failure(model.transform(numeric_inputs(test, numeric)))
    scored = scored.select("label", "p").cache()
    n = scored.count()
    metrics = evaluate(scored)
    scored.unpersist()
    return n, metrics


def evaluate_on(trained: TrainedModel, features: DataFrame, split: str) -> TrainedModel:
    """The same fitted model with its metrics taken on another split's labelled rows."""
    n, metrics = _evaluate_split(trained.model, labelled(features), trained.numeric_inputs, split)
    return replace(trained, test_rows=n, metrics=metrics)


def effective_params(algorithm: str, params: dict | None) -> dict:
    """Parameters with the algorithm's defaults filled in."""
    params = dict(params or {})
    return {**DEFAULT_GBT_PARAMS, **params} if algorithm == GBT else params


def score(model: PipelineModel, features: DataFrame, numeric: list[str] | None = None) -> DataFrame:
    """Add ``p``, the probability of failure within 30 days, to every feature row."""
    if numeric is None:
        numeric, _ = feature_columns(features)
    out = model.transform(numeric_inputs(features, numeric))
    return probability_of_failure(out)


def hyperparameters_json(trained: TrainedModel) -> str:
    return json.dumps(trained.params, sort_keys=True)


def metrics_json(trained: TrainedModel) -> str:
    return json.dumps({k: v for k, v in trained.metrics.items()}, sort_keys=True)
