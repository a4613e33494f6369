"""Read the pipeline's tables from a folder of Parquet files.

Each table is ``<data_dir>/<name>.parquet`` (a file or a folder of parts) and
is read with its declared schema, so a type drift in the files fails loudly
instead of silently changing results.  Readers are lazy: filters and column
selections applied later reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one named table with its declared schema."""
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


class Tables:
    """Lazy accessors for the tables in one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def fleet_snapshot(self) -> DataFrame:
        return self.read("fleet_snapshot")

    def snapshot_rows(self, snapshot_date) -> DataFrame:
        """Raw rows of one snapshot date; the filter reaches the Parquet scan."""
        return self.fleet_snapshot().where(F.col("snapshot_date") == F.lit(snapshot_date).cast("date"))

    def asset_type_dim(self) -> DataFrame:
        return self.read("asset_type_dim")

    def quarantine_log(self) -> DataFrame:
        return self.read("quarantine_log")

    def fleet_scores(self) -> DataFrame:
        return self.read("fleet_scores")

    def review_feedback(self) -> DataFrame:
        return self.read("review_feedback")

    def feature_baseline(self) -> DataFrame:
        return self.read("feature_baseline")

    def drift_log(self) -> DataFrame:
        return self.read("drift_log")

    def model_cards(self) -> DataFrame:
        return self.read("model_cards")

    def distribution_log(self) -> DataFrame:
        return self.read("distribution_log")

    def extract_lines(self) -> DataFrame:
        return self.read("extract_lines")
