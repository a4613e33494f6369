"""Features computed from only the columns that they need equal those computed from all columns."""

import pytest

from fleetpulse import jobs
from fleetpulse.operators.features import DERIVED_COLUMNS, stored_columns


def test_derived_features_name_their_source_columns():
    assert set(stored_columns({"open_recall_flag_num", "brake_wear_pct"})) == {
        "snapshot_date", "asset_id", "open_recall_flag", "critical_fault_code_flag", "brake_wear_pct"}
    assert stored_columns(None) is None


@pytest.fixture(scope="module")
def whole(spark, sf0001):
    return jobs.feature_table(spark, sf0001).select("asset_id", *DERIVED_COLUMNS).checkpoint()


@pytest.mark.parametrize("name", DERIVED_COLUMNS)
def test_a_feature_does_not_depend_on_the_columns_read(spark, sf0001, whole, name):
    alone = jobs.feature_table(spark, sf0001, needed={name}).select("asset_id", name)
    assert sorted(alone.collect(), key=str) == sorted(whole.select("asset_id", name).collect(), key=str)
