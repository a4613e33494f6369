"""The logistic fit finds MLlib's model in a few passes over the rows."""

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from fleetpulse.ml import logistic, training as tr


def made_rows(spark, share=0.5):
    """Inputs of very different sizes, two that nearly repeat each other, a rare flag and one that never changes."""
    x = [F.rand(i) for i in range(5)]
    inputs = spark.range(3000).select(
        (x[0] * 1000 + 18000).alias("a"), (x[1] / 100).alias("b"), (x[2] < 0.01).cast("double").alias("c"), x[3].alias("d"), x[4].alias("e"))
    inputs = inputs.select("*", (F.col("b") + F.col("e") / 10000).alias("f"), F.lit(3.0).alias("g"))
    label = (F.col("a") / 1000 - 18 + F.col("b") * 100 + F.col("c") + F.col("d") > 3 * share).cast("double")
    return inputs.select(label.alias("label"), array_to_vector(F.array(*"abcdfg")).alias("features")).checkpoint()


def test_model_is_that_of_mllib(spark):
    rows = made_rows(spark)
    sought = LogisticRegression(regParam=0.001, maxIter=2000, tol=1e-14)
    found, expected = logistic.fit(rows, sought), sought.fit(rows)
    assert found.coefficients.toArray() == pytest.approx(expected.coefficients.toArray(), rel=1e-3, abs=1e-6)
    assert found.intercept == pytest.approx(expected.intercept, rel=1e-3)


def test_labels_that_are_all_alike(spark):
    rows = made_rows(spark, share=-1)
    assert rows.where("label = 0").isEmpty()
    assert logistic.fit(rows, LogisticRegression(regParam=0.001)).transform(rows).where("prediction != 1").isEmpty()


def test_training_takes_few_spark_jobs(spark):
    features = spark.range(4000).select(
        F.col("id").cast("string").alias("asset_id"), F.lit("2026-09-01").cast("date").alias("snapshot_date"),
        *(F.rand(i).alias(f"x{i}") for i in range(12)), F.when(F.col("id") % 5 == 0, "test").otherwise("train").alias("data_split"))
    features = features.withColumn("failure_within_30d", (F.col("x0") + F.pow("x1", F.lit(3)) + F.rand(99) / 9 > 1).cast("smallint")).checkpoint()
    spark.sparkContext.setJobGroup("logistic", "")
    trained = tr.train(features, tr.LOGISTIC, "t")
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("logistic")
    spark.sparkContext.setJobGroup("other", "")
    assert trained.metrics["auc"] > 0.95 and 0 < len(jobs) < 50
