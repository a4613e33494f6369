"""Streaming jobs over landed Parquet files.

``start_snapshot_ingest`` keeps the current version per (asset_id,
snapshot_date) as raw rows, corrections and late rows arrive.  The current
table is partitioned by snapshot date and a hash bucket of the asset id.  Each
micro-batch is reduced to its own latest rows, merged with the stored rows of
the (date, bucket) partitions it touches, and only those partitions are
replaced, so a late correction rewrites one bucket of its date, not the whole
date.  They are replaced all at once: a stream that stops during a write leaves the
table as it was, and runs the batch again when it restarts.  The merge keeps, per key, the
distinct rows with the greatest ``loaded_at``; it is idempotent and
order-free, so results do not depend on batch boundaries and a replayed batch
changes nothing.

``start_quality_checks`` runs the quality rules continuously.  Row rules are
stateless and written per batch.  The uniqueness rule keeps a running count
per (snapshot_date, asset_id) in Spark's state store (update mode); an id is
reported once, in the batch where its count first reaches two.  The counts are
kept on disk (RocksDB); memory holds only its write buffers and caches.  Given a
quarantine log, each batch's violations also go there, so that curation leaves
those assets out; a batch that runs again replaces its own entries.

``start_critical_alerts`` writes one alert per arriving Critical score.

``start_drift_monitor`` keeps each snapshot date's drift up to date.  Rows are
stored by date and batch, and the dates of a batch are computed anew from all
their rows, so late rows count for their own date and a replayed batch changes
nothing.
"""

from __future__ import annotations

import hashlib
import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fleetpulse.operators.curate import dedup_latest
from fleetpulse.operators.quality import DUPLICATE_ID, row_rule_violations
from fleetpulse.plans.drift import snapshot_drift
from fleetpulse.schemas import SCORES_SCHEMA, SNAPSHOT_NAMES, SNAPSHOT_SCHEMA
from fleetpulse.sources.sinks import AppendLog, PartitionedTable, list_dirs

STREAM_VIOLATION_COLUMNS = ["asset_id", "snapshot_date", "rule_violated", "detail"]


def _reader(spark: SparkSession, path: str, schema, files_per_batch: int | None):
    r = spark.readStream.schema(schema)
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    return r.parquet(path)


def _start(writer, trigger: dict | None) -> StreamingQuery:
    return writer.trigger(**(trigger or {"availableNow": True})).start()


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams that start in here keep their state in RocksDB; a stream copies the session's settings when it starts.

    One that continues from a checkpoint stays with the store that it began with."""
    name = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name)
    spark.conf.set(name, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(name, before)


# --- ingest -------------------------------------------------------------------

DEFAULT_KEY_BUCKETS = 16
_BUCKET = "key_bucket"


def _bucket(buckets: int, col: str = "asset_id"):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(buckets)).cast("int")


def current_table(spark: SparkSession, path: str) -> PartitionedTable:
    schema = T.StructType(SNAPSHOT_SCHEMA.fields + [T.StructField(_BUCKET, T.IntegerType())])
    return PartitionedTable(spark, path, schema, ["snapshot_date", _BUCKET])


def merge_snapshot_batch(spark: SparkSession, current: PartitionedTable, batch: DataFrame,
                         buckets: int = DEFAULT_KEY_BUCKETS) -> None:
    """Upsert one batch of raw rows into the current-version table."""
    latest = dedup_latest(batch.select(*SNAPSHOT_NAMES)).withColumn(_BUCKET, _bucket(buckets))
    # the (date, bucket) partitions the batch touches: at most dates x buckets rows
    touched = [r.asDict() for r in latest.select("snapshot_date", _BUCKET).distinct().collect()]
    if not touched:
        return
    stored = current.read(only=touched).select(*SNAPSHOT_NAMES)
    merged = dedup_latest(stored.unionByName(latest.select(*SNAPSHOT_NAMES)))
    current.write(merged.withColumn(_BUCKET, _bucket(buckets)))
    current.drop_superseded()


def start_snapshot_ingest(spark: SparkSession, source_path: str, current_path: str,
                          checkpoint_path: str, files_per_batch: int | None = 1,
                          trigger: dict | None = None, buckets: int = DEFAULT_KEY_BUCKETS) -> StreamingQuery:
    """Start the ingest; ``buckets`` (id-hash buckets per date) must stay the
    same for the life of the current table."""
    current = current_table(spark, current_path)
    stream = _reader(spark, source_path, SNAPSHOT_SCHEMA, files_per_batch)
    writer = (stream.writeStream.option("checkpointLocation", checkpoint_path)
              .foreachBatch(lambda df, batch_id: merge_snapshot_batch(spark, current, df, buckets)))
    return _start(writer, trigger)


def run_snapshot_ingest(spark: SparkSession, source_path: str, current_path: str,
                        checkpoint_path: str, files_per_batch: int | None = 1,
                        buckets: int = DEFAULT_KEY_BUCKETS) -> DataFrame:
    """Process everything available, stop, and return the current-version table."""
    q = start_snapshot_ingest(spark, source_path, current_path, checkpoint_path, files_per_batch,
                              buckets=buckets)
    q.awaitTermination()
    return current_table(spark, current_path).read().select(*SNAPSHOT_NAMES)


# --- quality checks -----------------------------------------------------------

def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def _read_batches(spark: SparkSession, path: str, schema: str, exclude: int | None = None) -> DataFrame:
    parts = [d for d in list_dirs(spark, path) if d.startswith("batch_id=")]
    if exclude is not None:
        parts = [d for d in parts if d != f"batch_id={exclude}"]
    if not parts:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{path}/{d}" for d in parts])


_VIOLATION_SCHEMA = "asset_id string, snapshot_date date, rule_violated string, detail string"


def start_quality_checks(spark: SparkSession, source_path: str, dim: DataFrame, sink_path: str,
                         checkpoint_path: str, files_per_batch: int | None = 1,
                         trigger: dict | None = None, log: AppendLog | None = None) -> list[StreamingQuery]:
    """Start both kinds of rules; violations go to ``sink_path`` by snapshot date and, if given, to
    the quarantine ``log``.  Only these two streams may append to the log while they run."""
    one_at_a_time = threading.Lock()  # entries are numbered on from the last one
    name = hashlib.sha256(checkpoint_path.encode()).hexdigest()[:16]

    def quarantine(path: str, rule_kind: str, batch_id: int) -> None:
        if log is not None:
            found = spark.read.schema(_VIOLATION_SCHEMA).parquet(f"{path}/batch_id={batch_id}")
            with one_at_a_time:
                log.append(found.withColumn("quarantined_at", F.current_timestamp()), f"{name}-{rule_kind}-{batch_id}")

    rows_path = f"{sink_path}/row_rules"
    dup_path = f"{sink_path}/duplicates"
    stream = _reader(spark, source_path, SNAPSHOT_SCHEMA, files_per_batch)

    def row_batch(df: DataFrame, batch_id: int) -> None:
        found = row_rule_violations(df.select(*SNAPSHOT_NAMES), dim, carry=("snapshot_date",))
        _write_batch(found.select(*STREAM_VIOLATION_COLUMNS), rows_path, batch_id)
        quarantine(rows_path, "rows", batch_id)

    counts = stream.groupBy("snapshot_date", "asset_id").agg(F.count(F.lit(1)).alias("n"))

    def dup_batch(df: DataFrame, batch_id: int) -> None:
        reached = df.where(F.col("n") >= 2).select("snapshot_date", "asset_id")
        done = _read_batches(spark, dup_path, _VIOLATION_SCHEMA, exclude=batch_id)
        cond = (reached["snapshot_date"] == done["snapshot_date"]) & reached["asset_id"].eqNullSafe(done["asset_id"])
        new = reached.join(done, cond, "left_anti").select(
            "asset_id", "snapshot_date", F.lit(DUPLICATE_ID).alias("rule_violated"),
            F.lit("count>1").alias("detail"))
        _write_batch(new, dup_path, batch_id)
        quarantine(dup_path, "repeats", batch_id)

    q1 = _start(stream.writeStream.option("checkpointLocation", f"{checkpoint_path}/row_rules")
                .foreachBatch(row_batch), trigger)
    with _state_on_disk(spark):
        q2 = _start(counts.writeStream.outputMode("update")
                    .option("checkpointLocation", f"{checkpoint_path}/duplicates")
                    .foreachBatch(dup_batch), trigger)
    return [q1, q2]


def run_quality_checks_stream(spark: SparkSession, source_path: str, dim: DataFrame, sink_path: str,
                              checkpoint_path: str, files_per_batch: int | None = 1,
                              log: AppendLog | None = None) -> DataFrame:
    """Process everything available, stop, and return all violations so far."""
    for q in start_quality_checks(spark, source_path, dim, sink_path, checkpoint_path, files_per_batch, log=log):
        q.awaitTermination()
    return quality_sink(spark, sink_path)


def quality_sink(spark: SparkSession, sink_path: str) -> DataFrame:
    rows = _read_batches(spark, f"{sink_path}/row_rules", _VIOLATION_SCHEMA)
    dups = _read_batches(spark, f"{sink_path}/duplicates", _VIOLATION_SCHEMA)
    return rows.unionByName(dups).select(*STREAM_VIOLATION_COLUMNS)


# --- alerts -------------------------------------------------------------------

_ALERT_SCHEMA = "asset_id string, model_version string, predicted_probability decimal(6,5), scored_at timestamp"


def start_critical_alerts(spark: SparkSession, source_path: str, sink_path: str, checkpoint_path: str,
                          files_per_batch: int | None = 1, trigger: dict | None = None) -> StreamingQuery:
    stream = _reader(spark, source_path, SCORES_SCHEMA, files_per_batch)
    alerts = stream.where(F.col("risk_tier") == "Critical").select(
        "asset_id", "model_version", "predicted_probability", "scored_at")
    writer = (alerts.writeStream.option("checkpointLocation", checkpoint_path)
              .foreachBatch(lambda df, batch_id: _write_batch(df, sink_path, batch_id)))
    return _start(writer, trigger)


def run_critical_alerts(spark: SparkSession, source_path: str, sink_path: str, checkpoint_path: str,
                        files_per_batch: int | None = 1) -> DataFrame:
    start_critical_alerts(spark, source_path, sink_path, checkpoint_path, files_per_batch).awaitTermination()
    return _read_batches(spark, sink_path, _ALERT_SCHEMA)


# --- drift ----------------------------------------------------------------------

_DRIFT_SCHEMA = T.StructType([
    T.StructField("snapshot_date", T.DateType()), T.StructField("feature_name", T.StringType()),
    *(T.StructField(c, T.DecimalType(24, 12)) for c in ("baseline_mean", "current_mean", "pct_change")),
    T.StructField("drift_flag", T.BooleanType())])


def start_drift_monitor(spark: SparkSession, source_path: str, dim: DataFrame, quarantine: DataFrame,
                        baseline: DataFrame, sink_path: str, checkpoint_path: str, threshold: float = 15.0,
                        files_per_batch: int | None = 1, trigger: dict | None = None) -> StreamingQuery:
    stored_schema = T.StructType(SNAPSHOT_SCHEMA.fields + [T.StructField("batch_id", T.LongType())])
    stored = PartitionedTable(spark, f"{sink_path}/rows", stored_schema, ["snapshot_date", "batch_id"])
    result = PartitionedTable(spark, f"{sink_path}/drift", _DRIFT_SCHEMA)

    def update(df: DataFrame, batch_id: int) -> None:
        stored.write(df.withColumn("batch_id", F.lit(batch_id).cast("long")))
        dates = [r["snapshot_date"] for r in df.select("snapshot_date").distinct().collect()]
        rows = stored.read().where(F.col("snapshot_date").isin(dates)).select(*SNAPSHOT_NAMES)
        result.write(snapshot_drift(rows, dim, quarantine, baseline, threshold))

    stream = _reader(spark, source_path, SNAPSHOT_SCHEMA, files_per_batch)
    return _start(stream.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(update), trigger)


def run_drift_monitor(spark: SparkSession, source_path: str, dim: DataFrame, quarantine: DataFrame, baseline: DataFrame,
                      sink_path: str, checkpoint_path: str, threshold: float = 15.0,
                      files_per_batch: int | None = 1) -> DataFrame:
    """Process everything available, stop, and return the drift of every date so far."""
    start_drift_monitor(spark, source_path, dim, quarantine, baseline, sink_path, checkpoint_path, threshold,
                        files_per_batch).awaitTermination()
    return PartitionedTable(spark, f"{sink_path}/drift", _DRIFT_SCHEMA).read()
