"""Table writers: append-only logs, versioned tables and date-partitioned tables.

Plain Parquet has no MERGE or identity columns, so the pipeline's three write
patterns are built from ordinary Spark writes:

* ``AppendLog`` - audit logs (quarantine, drift, distribution, model cards).
  Each run writes its own ``run=<key>`` folder; a retry of the same run key
  overwrites that folder, so it leaves one copy.  Ids are dense and unique:
  the run's rows are staged once, counted per file (one small row per file),
  and numbered ``max existing id + file offset + row index``.
* ``VersionedTable`` - tables replaced as a whole (scores after an upsert,
  baselines, dimensions).  Each write goes to a new ``v=<n>`` folder and
  becomes current only once Spark has committed it (``_SUCCESS`` present).
* ``PartitionedTable`` - snapshot tables partitioned by ``snapshot_date``;
  writes replace the partitions they contain and those the caller names, which
  become empty if the new rows have none for them.  A manifest names the current
  files of each partition and is switched as a whole once they are written.
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


HIVE_NULL = "__HIVE_DEFAULT_PARTITION__"


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_fs(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = _hadoop_fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def list_files(spark: SparkSession, path: str) -> list[str]:
    fs, p = _hadoop_fs(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isFile()] if fs.exists(p) else []


def read_file(spark: SparkSession, path: str) -> str:
    fs, p = _hadoop_fs(spark, path)
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def create_file(spark: SparkSession, path: str, text: str) -> None:
    """Create a file with its whole content at once; fails if the file exists."""
    fs, p = _hadoop_fs(spark, path)
    jvm, p = spark.sparkContext._jvm, fs.makeQualified(p)
    draft = jvm.org.apache.hadoop.fs.Path(p.getParent(), f".{p.getName()}-{uuid.uuid4().hex[:8]}")
    stream = fs.create(draft)
    stream.write(bytearray(text.encode()))
    stream.close()
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(p.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    no_options = spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
    context.rename(draft, p, no_options)


def folder_stamp(spark: SparkSession, path: str) -> str:
    """Names, sizes and modification times of all files under a folder, in any store."""
    fs, p = _hadoop_fs(spark, path)
    files, found = fs.listFiles(p, True), []
    while files.hasNext():
        f = files.next()
        found.append(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(found)).encode()).hexdigest()


def remove_own_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created earlier in the same run."""
    fs, p = _hadoop_fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def run_key(value) -> str:
    """A folder-safe key for a run time or label."""
    return re.sub(r"[^0-9A-Za-z_.-]", "_", str(value))


class AppendLog:
    """An append-only log: a read-only base table plus runs written here."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, id_col: str,
                 base: DataFrame | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.id_col = id_col
        self.base = base

    def _written(self, exclude_run: str | None = None) -> DataFrame | None:
        runs = [d for d in list_dirs(self.spark, self.path) if d.startswith("run=")]
        if exclude_run is not None:
            runs = [d for d in runs if d != f"run={exclude_run}"]
        if not runs:
            return None
        paths = [f"{self.path}/{d}" for d in runs]
        return self.spark.read.schema(self.schema).parquet(*paths)

    def read(self, exclude_run: str | None = None) -> DataFrame:
        parts = [df for df in (self.base, self._written(exclude_run)) if df is not None]
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        out = parts[0].select(*self.schema.names)
        for p in parts[1:]:
            out = out.unionByName(p.select(*self.schema.names))
        return out

    def append(self, rows: DataFrame, key: str) -> DataFrame:
        """Append ``rows`` (all columns but the id) as run ``key``; return them with ids."""
        key = run_key(key)
        prior = self.read(exclude_run=key)
        max_id = prior.agg(F.max(self.id_col)).first()[0] or 0
        staging = f"{self.path}/_staging/{key}-{uuid.uuid4().hex[:8]}"
        payload_cols = [c for c in self.schema.names if c != self.id_col]
        rows.select(*payload_cols).write.mode("overwrite").parquet(staging)
        staged = self.spark.read.parquet(staging).select(
            "*", F.col("_metadata.file_path").alias("_file"),
            F.col("_metadata.row_index").alias("_row"))
        # One row per staged file; the file count is bounded by the write's tasks.
        counts = staged.groupBy("_file").count().orderBy("_file").collect()
        offsets, running = [], 0
        for r in counts:
            offsets.append((r["_file"], running))
            running += r["count"]
        if offsets:
            offset_df = self.spark.createDataFrame(offsets, "_file string, _offset long")
            numbered = staged.join(F.broadcast(offset_df), "_file").withColumn(
                self.id_col, F.lit(int(max_id)) + F.col("_offset") + F.col("_row") + F.lit(1))
        else:
            numbered = staged.withColumn(self.id_col, F.lit(None).cast("long"))
        out = numbered.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields])
        target = f"{self.path}/run={key}"
        out.write.mode("overwrite").parquet(target)
        remove_own_path(self.spark, staging)
        return self.spark.read.schema(self.schema).parquet(target)


class VersionedTable:
    """A table replaced as a whole; readers see the newest committed version."""

    def __init__(self, spark: SparkSession, path: str, base: DataFrame | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.base = base

    def _versions(self) -> list[int]:
        out = []
        for d in list_dirs(self.spark, self.path):
            m = re.fullmatch(r"v=(\d+)", d)
            if m and path_exists(self.spark, f"{self.path}/{d}/_SUCCESS"):
                out.append(int(m.group(1)))
        return sorted(out)

    def location(self) -> str | None:
        """Folder of the current version, if one was written."""
        v = self.current_version()
        return None if v is None else f"{self.path}/v={v}"

    def current_version(self) -> int | None:
        v = self._versions()
        return v[-1] if v else None

    def read(self) -> DataFrame:
        v = self.current_version()
        if v is None:
            if self.base is None:
                raise FileNotFoundError(f"no committed version under {self.path}")
            return self.base
        return self.spark.read.parquet(f"{self.path}/v={v}")

    def write(self, df: DataFrame) -> DataFrame:
        """Write a new version; it becomes current only after the write commits."""
        known = [int(m.group(1)) for d in list_dirs(self.spark, self.path)
                 if (m := re.fullmatch(r"v=(\d+)", d))]
        nxt = (max(known) + 1) if known else 1
        df.write.mode("errorifexists").parquet(f"{self.path}/v={nxt}")
        return self.read()


class PartitionedTable:
    """A snapshot table partitioned by ``snapshot_date`` (and optionally more keys).

    Each write puts its partitions under a folder of its own, ``commit=<id>``.  Then a
    manifest, a small file that maps every partition to the commit that holds it, takes the
    place of the last one in a single rename.  Readers follow the newest manifest, so they
    see all of a write or nothing of it, and a run that stops halfway changes nothing.  Of
    two writers that start from the same manifest, the later one fails.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType,
                 partition_cols: list[str] | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.partition_cols = partition_cols or ["snapshot_date"]
        self._commits: set[str] = set()
        self._superseded: list[list[str]] = []

    def write(self, df: DataFrame, replaces: dict | list[dict] | None = None) -> None:
        """Replace the partitions present in ``df``, and all others whose values match (one of) ``replaces``."""
        number, before = self._manifest()
        commit = uuid.uuid4().hex[:16]
        target = f"{self.path}/commit={commit}"
        df.select(*self.schema.names).write.partitionBy(*self.partition_cols).parquet(target)
        self._commits.add(commit)
        after = before.copy()
        for match in [replaces] if isinstance(replaces, dict) else replaces or []:
            after = {folder: c for folder, c in after.items() if not self._matches(folder, match)}
        after.update(dict.fromkeys(self._folders_under(target), commit))
        self._switch(number + 1, after)
        self._superseded.append([f"{self.path}/commit={c}/{folder}" for folder, c in before.items()
                                 if c in self._commits and after.get(folder) != c])

    def _switch(self, number: int, folders: dict[str, str]) -> None:
        create_file(self.spark, f"{self.path}/_manifests/{number:012d}.json", json.dumps(folders, sort_keys=True))

    def _manifest(self) -> tuple[int, dict[str, str]]:
        """Number and content ({partition folder: commit}) of the newest manifest."""
        names = [n for n in list_files(self.spark, f"{self.path}/_manifests") if re.fullmatch(r"\d+\.json", n)]
        if not names:
            return 0, {}
        newest = max(names)
        return int(newest[:-5]), json.loads(read_file(self.spark, f"{self.path}/_manifests/{newest}"))

    def _folders_under(self, root: str) -> list[str]:
        found = [""]
        for c in self.partition_cols:
            found = [f"{f}/{d}".lstrip("/") for f in found for d in list_dirs(self.spark, f"{root}/{f}") if d.startswith(f"{c}=")]
        return found

    @staticmethod
    def _matches(folder: str, match: dict) -> bool:
        parts = folder.split("/")
        return all(f"{c}={HIVE_NULL if value is None else value}" in parts for c, value in match.items())

    def partitions(self, only: list[dict] | None = None) -> list[str]:
        """Folders of the current partitions, or of those that match one of ``only``."""
        return [f"{self.path}/commit={commit}/{folder}" for folder, commit in sorted(self._manifest()[1].items())
                if only is None or any(self._matches(folder, match) for match in only)]

    def read(self, only: list[dict] | None = None) -> DataFrame:
        """The current rows, or those of the partitions that match one of ``only``."""
        folders = self.partitions(only)
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return (self.spark.read.schema(self.schema).option("basePath", self.path).parquet(*folders)
                .select(*self.schema.names))

    def drop_superseded(self) -> None:
        """Delete what this object wrote and replaced before its last write.

        What the last write replaced stays, for readers that began before it."""
        while len(self._superseded) > 1:
            for folder in self._superseded.pop(0):
                remove_own_path(self.spark, folder)
