"""Session settings and the shared working folder.

Jobs that write tables (quarantine appends, curated partitions, models, score
versions) write under a shared folder that every executor can reach.  On a
cluster that is the folder named by ``spark.checkpoint.dir``; it is read from
the session and never replaced.  Only a local-mode session without that setting
(tests, a laptop) gets a fresh private folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "fleetpulse", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    value = spark.conf.get(_CHECKPOINT_KEY, None) or sc.getConf().get(_CHECKPOINT_KEY, None)
    return value or None


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one only where it is unset.

    A cluster session must name a shared folder in ``spark.checkpoint.dir``; a
    local session without one gets a private folder under the system temp dir.
    """
    found = _configured_checkpoint_dir(spark)
    if found:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(found)
        return spark.sparkContext.getCheckpointDir() or found
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder shared by all executors")
    path = tempfile.mkdtemp(prefix="fleetpulse-ckpt-")
    spark.sparkContext.setCheckpointDir(path)
    return spark.sparkContext.getCheckpointDir() or path


def _strip_scheme(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def new_workspace(spark: SparkSession, purpose: str = "run") -> str:
    """A fresh folder for one job's tables, under the shared checkpoint folder."""
    base = ensure_checkpoint_dir(spark)
    root = base.rstrip("/") + f"/fleetpulse-{purpose}-{uuid.uuid4().hex[:12]}"
    local = _strip_scheme(root)
    if _is_local(spark) and not local.startswith(("hdfs:", "s3", "gs:", "abfs")):
        os.makedirs(local, exist_ok=True)
        return local
    return root
