"""Per-asset explanation from the logistic challenger.

For each numeric input j, the contribution to the log-odds relative to an
average train asset is ``coef_j * (x_j - mean_j)`` (NULL inputs are imputed
with the train mean, so they contribute 0).  The top contributing feature is
the input with the largest positive contribution, ties by name; NULL when no
input contributes positively.  Everything is one projection over the feature
rows with the coefficients as literals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.ml.matrix import numeric_inputs
from fleetpulse.ml.training import TrainedModel


def top_contributions(features: DataFrame, model: TrainedModel) -> DataFrame:
    coef = model.coefficients or {}
    terms = []
    for name in sorted(model.numeric_inputs):
        c = coef.get(f"i_{name}")
        mean = model.train_means.get(name)
        if c is None or mean is None or c == 0.0:
            continue
        x = F.coalesce(F.col(f"n_{name}"), F.lit(mean))
        pushed = F.lit(c) * (x - F.lit(mean))
        # of equal contributions the first name has the greatest place
        terms.append(F.when(pushed > 0, F.struct(pushed.alias("v"), F.lit(-len(terms)).alias("place"), F.lit(name).alias("name"))))
    rows = numeric_inputs(features, model.numeric_inputs)
    if not terms:
        return rows.select("asset_id", F.lit(None).cast("string").alias("top_contributing_feature"))
    name = F.array_max(F.array(*terms))["name"]
    return rows.select("asset_id", name.alias("top_contributing_feature"))


def with_top_feature(scores: DataFrame, tops: DataFrame) -> DataFrame:
    """Stored scores with ``top_contributing_feature`` replaced where explained."""
    t = tops.select(F.col("asset_id").alias("_aid"), F.col("top_contributing_feature").alias("_top"), F.lit(True).alias("_hit"))
    j = scores.join(t, scores["asset_id"] == t["_aid"], "left")
    cols = [F.when(F.col("_hit").isNotNull(), F.col("_top")).otherwise(F.col(c)).alias(c)
            if c == "top_contributing_feature" else F.col(c) for c in scores.columns]
    return j.select(*cols)
