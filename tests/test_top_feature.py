"""The strongest input of a row is found in one look at each of its inputs."""

from fleetpulse.ml.explain import top_contributions
from fleetpulse.ml.training import LOGISTIC, TrainedModel


def test_strongest_input(spark):
    names = ["b", "a", "c"]
    model = TrainedModel("t", LOGISTIC, None, {}, 0, 0, coefficients={"i_a": 1.0, "i_b": 1.0, "i_c": -2.0},
                         numeric_inputs=names, train_means=dict.fromkeys(names, 1.0))
    rows = [("tie", 3.0, 3.0, 1.0), ("below", 2.0, 1.0, 0.0), ("none", 1.0, 0.0, 2.0), ("unknown", None, None, None), ("b", None, 4.0, None)]
    found = top_contributions(spark.createDataFrame(rows, "asset_id string, a double, b double, c double"), model)
    assert {r[0]: r[1] for r in found.collect()} == {"tie": "a", "below": "c", "none": None, "unknown": None, "b": "b"}
    # a function called for each input would look at all inputs again each time
    assert "lambda" not in found._jdf.queryExecution().toString()
