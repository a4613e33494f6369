"""Saved models and their governance cards, kept in the warehouse by version name."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from fleetpulse.ml import training as tr
from fleetpulse.sources.sinks import path_exists
from fleetpulse.warehouse import Warehouse

MODEL_PROJECT = "fleet_failure_30d"
INTENDED_USE = ("Orders the workshop queue: assets with a high probability of breaking down within 30 days "
                "are looked at first. A low score is no clearance to skip a due inspection.")
KNOWN_LIMITATIONS = ("Learns from the labelled rows of a single month and is tested on 15 percent of that month's "
                     "assets, so seasonal wear and new asset types are untested.")
ALGORITHM_RISK = {tr.GBT: "Elevated", tr.LOGISTIC: "Standard", tr.SVM: "Standard", tr.NEURAL_NET: "Standard"}
CARD = ("project_name string, model_version string, algorithm string, training_data_summary string, "
        "hyperparameters string, performance_metrics string, intended_use string, known_limitations string, "
        "trained_at timestamp, approved_by string, risk_classification string")


def register_model(spark: SparkSession, wh: Warehouse, trained: tr.TrainedModel, snapshot_date: dt.date,
                   run_time: dt.datetime) -> DataFrame:
    """Save the fitted pipeline under its version and append its model card."""
    trained.model.write().overwrite().save(wh.model_path(trained.version))
    if trained.coefficients is not None:
        coef = spark.createDataFrame(sorted(trained.coefficients.items()), "input_name string, coefficient double")
        coef.coalesce(1).write.mode("overwrite").parquet(wh.model_path(trained.version) + "_coefficients")
    summary = (f"train_rows={trained.train_rows} test_rows={trained.test_rows} "
               f"snapshot_date={snapshot_date.isoformat()} split=md5_hash_70_15_15")
    row = (MODEL_PROJECT, trained.version, trained.algorithm, summary, tr.hyperparameters_json(trained),
           tr.metrics_json(trained), INTENDED_USE, KNOWN_LIMITATIONS, run_time, None,
           ALGORITHM_RISK.get(trained.algorithm, "Standard"))
    return wh.model_cards().append(spark.createDataFrame([row], CARD), f"{trained.version}-{run_time.isoformat()}")


def stored_model(spark: SparkSession, wh: Warehouse, version: str) -> PipelineModel | None:
    """The model saved under ``version``, or None."""
    path = wh.model_path(version)
    return PipelineModel.load(path) if path_exists(spark, path) else None
