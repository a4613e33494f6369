"""L2-penalised logistic regression for large training sets, by Newton's method.

The loss and penalty are those of MLlib's ``LogisticRegression`` with standardised inputs, and so
is the model.  Its own search takes a Spark job for each of a hundred or more small steps;
Newton's method needs about ten.  For a step each task adds up the loss, slopes and curvature of
its rows.  Only these sums, whose size does not depend on the number of rows, reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.common import _py2java
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_STEPS = 100
TOLERANCE = 1e-10  # of the loss that one more step may still save


def _sums(rows: DataFrame, mean: np.ndarray, scale: np.ndarray, weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Loss, gradient and Hessian at ``weights`` (the last is the intercept), summed over all rows."""
    size = len(weights)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loss, slopes, curves = 0.0, np.zeros(size), np.zeros((size, size))
        for b in batches:
            x = np.ones((b.num_rows, size))
            x[:, :-1] = (b["x"].flatten().to_numpy().reshape(b.num_rows, -1) - mean) * scale
            y, margin = b["label"].to_numpy(), x @ weights
            p = np.exp(-np.logaddexp(0, -margin))
            loss += float(np.sum(np.logaddexp(0, margin) - y * margin))
            slopes += (p - y) @ x
            curves += x.T @ (x * (p * (1 - p))[:, None])
        found = np.concatenate([[loss], slopes, curves.ravel()])
        yield pa.RecordBatch.from_arrays([pa.array([found.tobytes()], pa.binary())], ["sums"])

    parts = rows.select(vector_to_array("features").alias("x"), "label").mapInArrow(add, "sums binary").collect()
    total = sum(np.frombuffer(r["sums"]) for r in parts)
    return float(total[0]), total[1:size + 1], total[size + 1:].reshape(size, size)


def fit(rows: DataFrame, estimator: LogisticRegression) -> LogisticRegressionModel:
    """The model that ``estimator`` (L2 penalty, standardised inputs) looks for on ``rows``: ``features`` and ``label`` (0 or 1)."""
    about = rows.agg(Summarizer.metrics("mean", "std").summary(F.col("features")).alias("inputs"),
                     F.count("label").alias("n"), F.avg("label").alias("share")).first()
    n, share = about["n"], about["share"]
    if not n or share in (0.0, 1.0):
        return estimator.fit(rows)  # nothing to tell apart
    mean, std = (about["inputs"][k].toArray() for k in ("mean", "std"))
    scale = np.divide(1.0, std, out=np.zeros(len(std)), where=std > 0)
    penalty = np.append(np.full(len(std), estimator.getRegParam()), 0.0)
    weights, step, lowest = np.append(np.zeros(len(std)), np.log(share / (1 - share))), None, np.inf
    for _ in range(MAX_STEPS):
        loss, slopes, curves = _sums(rows, mean, scale, weights)
        loss = loss / n + penalty @ weights ** 2 / 2
        if loss > lowest + TOLERANCE:  # too far
            step = step / 2
            weights = weights + step
            continue
        lowest, slopes = loss, slopes / n + penalty * weights
        step = np.linalg.solve(curves / n + np.diag(penalty), slopes)
        weights = weights - step
        if slopes @ step / 2 < TOLERANCE:
            break
    coefficients = weights[:-1] * scale
    context = rows.sparkSession.sparkContext
    made = context._jvm.org.apache.spark.ml.classification.LogisticRegressionModel(
        estimator.uid, _py2java(context, Vectors.dense(coefficients)), float(weights[-1] - coefficients @ mean))
    return estimator._copyValues(LogisticRegressionModel(made))
