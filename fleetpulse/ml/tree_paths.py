"""What pushed a boosted-tree score up or down, from the paths that a row takes.

Every node of a tree has a mean prediction.  Walking from the root to a leaf, each step
changes that mean, and the change belongs to the input that the node asks about.  So the
contributions of all inputs and a constant, the weighted sum of the roots, add up to the
margin of the score exactly.  Slots of one column (its categories) count together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.ml.matrix import FEATURES, numeric_inputs, vector_slot_names
from fleetpulse.ml.training import TrainedModel
from fleetpulse.session import new_workspace

HASHED = "open text columns"


def column_of_slot(slot: str, columns: list[str]) -> str:
    """The table column behind a slot of the assembled vector: ``i_<column>`` or ``oh_<column>_<category>``."""
    if slot.startswith("i_"):
        return slot[2:]
    return max((c for c in columns if slot.startswith(f"oh_{c}_")), key=len, default=HASHED)


class Paths:
    """An ensemble as arrays, one entry a node: the slot it asks about (-1 for a leaf), the
    threshold, the two children and the weighted mean prediction."""

    def __init__(self, spark: SparkSession, ensemble: GBTClassificationModel):
        folder = new_workspace(spark, "model") + "/ensemble"
        ensemble.write().save(folder)  # the stored form lists all nodes; an ensemble has a few ten thousand
        nodes = spark.read.parquet(f"{folder}/data").select("treeID", "nodeData.*").orderBy("treeID", "id").collect()
        first = {}
        for at, n in enumerate(nodes):
            first.setdefault(n["treeID"], at)
        self.roots = list(first.values())
        self.slot = np.array([n["split"]["featureIndex"] for n in nodes], np.int32)
        self.threshold, children = np.zeros(len(nodes)), np.zeros((2, len(nodes)), np.int32)
        for at, n in enumerate(nodes):
            values, categories = n["split"]["leftCategoriesOrThreshold"], n["split"]["numCategories"]
            if self.slot[at] < 0:
                continue
            if categories > 2:
                raise ValueError("only numbers and 0/1 columns can be explained")
            ways = [n["leftChild"], n["rightChild"]]
            self.threshold[at] = values[0] if categories < 0 else 0.5
            children[:, at] = [first[n["treeID"]] + c for c in (ways[::-1] if categories > 0 and values == [1.0] else ways)]
        self.left, self.right = children
        weights = list(ensemble.treeWeights)
        self.mean = np.array([weights[n["treeID"]] * n["prediction"] for n in nodes])
        self.base = float(self.mean[self.roots].sum())

    def contributions(self, rows: np.ndarray, group: np.ndarray, groups: int) -> np.ndarray:
        """One row of contributions per input row; ``group`` maps a slot to its column's place."""
        out, every = np.zeros((len(rows), groups)), np.arange(len(rows))
        for root in self.roots:
            at = np.full(len(rows), root)
            while (asked := self.slot[at] >= 0).any():
                some, here = every[asked], at[asked]
                slot = self.slot[here]
                there = np.where(rows[some, slot] <= self.threshold[here], self.left[here], self.right[here])
                out[some, group[slot]] += self.mean[there] - self.mean[here]
                at[asked] = there
        return out


def score_contributions(features: DataFrame, model: TrainedModel) -> DataFrame:
    """(asset_id, snapshot_date, margin, base, contributions): the map tells each column's part
    of the margin; ``base`` and all parts add up to it.  The probability is 1 / (1 + exp(-2 margin))."""
    *preparation, ensemble = model.model.stages
    rows = PipelineModel(stages=preparation).transform(numeric_inputs(features, model.numeric_inputs))
    columns = [column_of_slot(s, features.columns) for s in vector_slot_names(rows)]
    columns += [HASHED] * (ensemble.numFeatures - len(columns))
    names = sorted(set(columns))
    group, paths = np.array([names.index(c) for c in columns]), Paths(features.sparkSession, ensemble)

    @F.pandas_udf("array<double>")
    def parts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            found = paths.contributions(np.array(batch.tolist(), float).reshape(len(batch), -1), group, len(names)) if len(batch) else []
            yield pd.Series(list(found), dtype=object)

    scored = ensemble.transform(rows).select(
        "asset_id", "snapshot_date", vector_to_array(F.col("rawPrediction"))[1].alias("margin"), F.lit(paths.base).alias("base"),
        parts(vector_to_array(F.col(FEATURES))).alias("parts"))
    return scored.select("asset_id", "snapshot_date", "margin", "base",
                         F.map_from_arrays(F.array(*map(F.lit, names)), "parts").alias("contributions"))


def strongest(contributions: DataFrame, n: int = 3) -> DataFrame:
    """Up to ``n`` rows an asset: the columns that push its score up the most, ties by name."""
    positive = F.filter(F.map_entries("contributions"), lambda e: e["value"] > 0)
    order = F.array_sort(F.transform(positive, lambda e: F.struct((-e["value"]).alias("v"), e["key"].alias("feature"))))
    return (contributions.select("asset_id", "snapshot_date", "margin", F.posexplode(F.slice(order, 1, n)).alias("rank", "x"))
            .select("asset_id", "snapshot_date", (F.col("rank") + 1).alias("rank"), F.col("x.feature").alias("feature"),
                    (-F.col("x.v")).alias("contribution"), "margin"))
