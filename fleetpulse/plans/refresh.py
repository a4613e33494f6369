"""The monthly run on a new extract, restartable stage by stage.

Stages, in order: load the extract into the raw table, run the quality rules
(appending to the quarantine log), curate, build features, train the main
model, score and upsert, check drift, and log the score distribution.  Each
stage reads its inputs from the warehouse tables written by earlier stages and
records a completion marker with its row count under ``runs/<run key>``.  A
restart with the same run key skips completed stages and resumes at the first
unfinished one; log appends are keyed by run time, so a rerun duplicates no
log rows.  If the load fails or gives no row, nothing downstream is published.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.ml import PipelineModel

from fleetpulse.ml import training as tr
from fleetpulse.ml.matrix import feature_columns
from fleetpulse.ml.registry import register_model
from fleetpulse.operators import curate as cur
from fleetpulse.operators import features as feat
from fleetpulse.operators import monitoring as mon
from fleetpulse.operators import quality as dq
from fleetpulse.operators import scoring as sc
from fleetpulse.operators.common import cut_lineage
from fleetpulse.sources import extract
from fleetpulse.sources.sinks import path_exists, run_key
from fleetpulse.sources.tables import Tables
from fleetpulse.warehouse import Warehouse

STAGES = ["raw_loaded", "quarantined", "curated", "features", "train_rows", "scored",
          "scores_total", "drift_checks"]


class StageLedger:
    """Completion markers (with row counts) for the stages of one run."""

    def __init__(self, spark: SparkSession, wh: Warehouse, key: str):
        self.spark = spark
        self.root = wh.path(f"runs/{run_key(key)}")

    def _path(self, stage: str) -> str:
        return f"{self.root}/stage={stage}"

    def done(self, stage: str) -> int | None:
        p = self._path(stage)
        if not path_exists(self.spark, f"{p}/_SUCCESS"):
            return None
        return self.spark.read.json(p).first()["row_count"]

    def run(self, stage: str, body: Callable[[], int]) -> int:
        found = self.done(stage)
        if found is not None:
            return found
        count = int(body())
        (self.spark.createDataFrame([(stage, count)], "stage string, row_count long")
         .coalesce(1).write.mode("overwrite").json(self._path(stage)))
        return count

    def summary(self) -> DataFrame:
        rows = [(s, self.done(s)) for s in STAGES]
        return self.spark.createDataFrame(rows, "stage string, row_count long")


def monthly_refresh(spark: SparkSession, data_dir: str, wh: Warehouse, snapshot_date: dt.date,
                    run_time: dt.datetime, batch_id: int = 1, version: str = "gbt_monthly",
                    drift_threshold: float = 15.0, model_params: dict | None = None) -> DataFrame:
    t = Tables(spark, data_dir)
    dim = t.asset_type_dim()
    ledger = StageLedger(spark, wh, f"{snapshot_date.isoformat()}-{run_time.isoformat()}")
    raw_table = wh.raw()
    key = run_time.isoformat()

    def raw_rows() -> DataFrame:
        return raw_table.read().where((F.col("snapshot_date") == F.lit(snapshot_date))
                                      & (F.col("load_batch_id") == F.lit(batch_id)))

    def load() -> int:
        loaded = extract.load_extract(wh, t.extract_lines(), batch_id, run_time, snapshot_date).count()
        if not loaded:
            raise ValueError("no line of the extract could be loaded; the reasons are in raw/extract_rejects")
        return loaded

    ledger.run("raw_loaded", load)

    def check() -> int:
        found = dq.quality_violations(raw_rows(), dim)
        written = wh.quarantine_log().append(
            found.withColumn("quarantined_at", F.lit(run_time).cast("timestamp")), key)
        return written.count()

    ledger.run("quarantined", check)

    curated_table = wh.curated()

    def curated_rows() -> DataFrame:
        return curated_table.read().where(F.col("snapshot_date") == F.lit(snapshot_date))

    def curate() -> int:
        curated_table.write(cur.curated_rows(raw_rows(), dim, wh.quarantine_log().read()),
                            {"snapshot_date": snapshot_date})
        return curated_rows().count()

    ledger.run("curated", curate)

    def features() -> int:
        built = feat.build_features(cut_lineage(curated_rows()), dim)
        return wh.publish_features(built, "v1").count()

    ledger.run("features", features)

    def train() -> int:
        trained = tr.train(wh.features("v1"), tr.GBT, version, model_params)
        register_model(spark, wh, trained, snapshot_date, run_time)
        return trained.train_rows

    ledger.run("train_rows", train)

    def score() -> int:
        model = PipelineModel.load(wh.model_path(version))
        f = wh.features("v1")
        numeric, _ = feature_columns(f)
        new = cut_lineage(sc.assign_scores(tr.score(model, f, numeric), "p", version, run_time))
        sc.assert_unique_keys(new)
        scores = wh.scores()
        scores.write(sc.upsert_scores(scores.read(), new))
        return new.count()

    ledger.run("scored", score)

    def scores_total() -> int:
        return wh.scores().read().select("asset_id").unionByName(
            curated_rows().select("asset_id")).distinct().count()

    ledger.run("scores_total", scores_total)

    def drift() -> int:
        rows = mon.check_drift(wh.features("v1"), wh.feature_baseline().read(), run_time, drift_threshold)
        written = wh.drift_log().append(rows, key)
        wh.distribution_log().append(mon.prediction_distribution(wh.scores().read(), run_time), key)
        return written.count()

    ledger.run("drift_checks", drift)
    return ledger.summary()


def describe_run(summary: DataFrame) -> str:
    return json.dumps({r["stage"]: r["row_count"] for r in summary.collect()})
