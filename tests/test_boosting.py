"""Boosted trees depend on the rows alone and learn what MLlib's own classifier learns."""

import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from fleetpulse.ml import boosting
from fleetpulse.ml.training import evaluate, probability_of_failure


@pytest.fixture(scope="module")
def rows(spark):
    """Two numbers and a rare flag; the label follows from all three, with some noise."""
    x = [F.rand(i) for i in (1, 2, 3)]
    made = spark.range(4000).select("id", x[0].alias("a"), x[1].alias("b"), (x[2] < 0.1).cast("double").alias("c"), F.rand(4).alias("noise"))
    label = (F.col("a") * F.col("b") + F.col("c") / 2 + F.col("noise") / 5 > 0.5).cast("double")
    return made.select(F.col("id").alias("row_key"), label.alias("label"), array_to_vector(F.array("a", "b", "c")).alias("features")).checkpoint()


def fitted(rows):
    return boosting.fit(rows, n_estimators=4, max_depth=3, learning_rate=0.3, subsample=0.8, colsample=0.8, seed=7)


def test_partitions_and_order_do_not_change_the_model(rows):
    one = fitted(rows.coalesce(1).sortWithinPartitions("row_key"))
    many = fitted(rows.repartition(5).sortWithinPartitions(F.desc("row_key")))
    assert one.toDebugString.split("\n", 1)[1] == many.toDebugString.split("\n", 1)[1]
    assert "feature 2" in one.toDebugString


def test_quality_is_that_of_mllib(rows):
    mllib = GBTClassifier(maxIter=4, maxDepth=3, stepSize=0.3, subsamplingRate=0.8, featureSubsetStrategy="0.8", seed=7).fit(rows)
    found, expected = (evaluate(probability_of_failure(m.transform(rows)))["auc"] for m in (fitted(rows), mllib))
    assert found > 0.9 and found == pytest.approx(expected, abs=0.03)
