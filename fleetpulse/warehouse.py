"""The warehouse: where the pipeline's written tables live, layer by layer.

A warehouse is a root folder with one sub-folder per layer (raw, curated,
features, models, predictions, monitoring).  It is seeded by a folder of input
tables: logs and versioned tables start from those tables, which are only ever
read; everything the jobs write goes under the root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetpulse import schemas as S
from fleetpulse.operators.features import FEATURE_DESCRIPTIONS
from fleetpulse.session import new_workspace
from fleetpulse.sources.sinks import AppendLog, PartitionedTable, VersionedTable, path_exists
from fleetpulse.sources.tables import Tables, table_path


class Warehouse:
    def __init__(self, spark: SparkSession, root: str, seed_dir: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seed = Tables(spark, seed_dir) if seed_dir else None

    @classmethod
    def create(cls, spark: SparkSession, seed_dir: str | None = None, root: str | None = None) -> "Warehouse":
        """A warehouse at ``root``, or in a fresh folder under the shared checkpoint folder."""
        return cls(spark, root or new_workspace(spark, "warehouse"), seed_dir)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _seed(self, name: str) -> DataFrame | None:
        if self.seed is None:
            return None
        if not path_exists(self.spark, table_path(self.seed.data_dir, name)):
            return None
        return self.seed.read(name)

    # --- logs -------------------------------------------------------------
    def quarantine_log(self) -> AppendLog:
        return AppendLog(self.spark, self.path("monitoring/dq_quarantine"), S.QUARANTINE_SCHEMA,
                         "quarantine_id", self._seed("quarantine_log"))

    def drift_log(self) -> AppendLog:
        return AppendLog(self.spark, self.path("monitoring/feature_drift_log"), S.DRIFT_LOG_SCHEMA,
                         "check_id", self._seed("drift_log"))

    def distribution_log(self) -> AppendLog:
        return AppendLog(self.spark, self.path("monitoring/prediction_distribution_log"),
                         S.DISTRIBUTION_LOG_SCHEMA, "log_id", self._seed("distribution_log"))

    def model_cards(self) -> AppendLog:
        return AppendLog(self.spark, self.path("models/model_card"), S.MODEL_CARD_SCHEMA,
                         "model_id", self._seed("model_cards"))

    # --- versioned tables -------------------------------------------------
    def scores(self) -> VersionedTable:
        return VersionedTable(self.spark, self.path("predictions/fleet_failure_scores"),
                              self._seed("fleet_scores"))

    def feature_baseline(self) -> VersionedTable:
        return VersionedTable(self.spark, self.path("monitoring/feature_baseline"),
                              self._seed("feature_baseline"))

    def asset_type_dim(self) -> VersionedTable:
        return VersionedTable(self.spark, self.path("curated/dim_asset_type"),
                              self._seed("asset_type_dim"))

    # --- partitioned tables -----------------------------------------------
    def raw(self) -> PartitionedTable:
        return PartitionedTable(self.spark, self.path("raw/fleet_health_snapshot"), S.SNAPSHOT_SCHEMA,
                                ["snapshot_date", "load_batch_id"])

    def extract_rejects(self) -> PartitionedTable:
        return PartitionedTable(self.spark, self.path("raw/extract_rejects"), S.REJECT_SCHEMA, ["load_batch_id"])

    def curated(self) -> PartitionedTable:
        return PartitionedTable(self.spark, self.path("curated/fleet_health"), S.SNAPSHOT_SCHEMA)

    def feature_history(self, schema: T.StructType) -> PartitionedTable:
        """Features of many snapshots, replaced by snapshot date."""
        return PartitionedTable(self.spark, self.path("features/fleet_health_history"), schema)

    # --- features and models ----------------------------------------------
    def publish_features(self, features: DataFrame, version: str = "v1",
                         column_descriptions: dict[str, str] = FEATURE_DESCRIPTIONS) -> DataFrame:
        """Write feature table ``version`` (replacing only it) with descriptions.

        Fails when asset_id repeats or is NULL within a snapshot date."""
        bad = (features.groupBy("snapshot_date", "asset_id").agg(F.count(F.lit(1)).alias("_n"))
               .where((F.col("_n") > 1) | F.col("asset_id").isNull()).limit(1).collect())
        if bad:
            raise ValueError(f"feature key repeats or is NULL: {bad[0]['asset_id']!r}")
        target = self.path(f"features/fleet_health_features/version={version}")
        features.write.mode("overwrite").parquet(target)
        descriptions = [(k, v) for k, v in column_descriptions.items()]
        (self.spark.createDataFrame(descriptions, "column_name string, description string")
         .coalesce(1).write.mode("overwrite").json(self.path(f"features/descriptions/version={version}")))
        return self.spark.read.parquet(target)

    def features(self, version: str = "v1") -> DataFrame:
        return self.spark.read.parquet(self.path(f"features/fleet_health_features/version={version}"))

    def model_path(self, version: str) -> str:
        return self.path(f"models/registry/{version}")

    def add_new(self, name: str, df: DataFrame, key: str) -> DataFrame:
        """Append the rows whose key the table does not have yet, so that a retry adds nothing."""
        target = self.path(name)
        if path_exists(self.spark, target):
            df = df.join(self.spark.read.parquet(target).select(key), key, "left_anti").select(df.columns)
        df.write.mode("append").parquet(target)
        return self.spark.read.parquet(target)

    def write_table(self, name: str, df: DataFrame) -> DataFrame:
        """Replace a whole table (used for small derived tables)."""
        target = self.path(name)
        df.write.mode("overwrite").parquet(target)
        return self.spark.read.parquet(target)
