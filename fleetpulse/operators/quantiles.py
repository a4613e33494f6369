"""Equal-count buckets over a global ordering, without a one-partition window.

``exact_ntile`` gives the same buckets as SQL ``NTILE(n) OVER (ORDER BY value, key)``
from counts.  Rows are counted per distinct value, and running totals of the counts
tell where each value stands.  A value between two bucket edges gives all its rows one
bucket.  Only for values that straddle an edge, at most n-1 a group, are the keys (not
the rows) ordered, to find the keys at which the next bucket begins.  A last map-only
pass then gives each row its bucket.

``global_positions`` numbers all rows of an ordering.  Rows are range-partitioned on the
full ordering (sampling picks the range bounds, and the order includes a unique tiebreak,
so a hot value is spread over several tasks), sorted within partitions and checkpointed.
Each partition's row count (one number per partition) gives its starting offset, and a
row's global position is that offset plus its index inside the partition.

``approx_ntile`` needs no counts: a bounded random sample of order
keys fixes the n-1 bucket edges, and each row's bucket is the number of edges
at or below it - a map-only pass.  With ``sample_size`` 100k the rank error is
about 0.2% of N (standard deviation), well inside a 1% tolerance, and buckets
never decrease along the ordering.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.operators.common import bounded_broadcast

_INDEX_BITS = 33  # monotonically_increasing_id keeps the record index in the low 33 bits


def bucket_of_position(pos, total, n: int) -> Column:
    """NTILE bucket (1-based) of 0-based position ``pos`` among ``total`` rows.

    ``pos`` and ``total`` may be columns (a per-group total) or numbers."""
    pos = pos if isinstance(pos, Column) else F.lit(pos)
    total = (total if isinstance(total, Column) else F.lit(total)).cast("long")
    q = F.floor(total / F.lit(n)).cast("long")
    r = (total - q * F.lit(n)).cast("long")
    big = r * (q + F.lit(1))
    first = F.floor(pos / (q + F.lit(1))) + F.lit(1)
    rest = r + F.floor((pos - big) / F.when(q == 0, F.lit(1)).otherwise(q)) + F.lit(1)
    return F.when(pos < big, first).otherwise(rest).cast("int")


def global_positions(df: DataFrame, order: list[Column], partitions: int | None = None,
                     out_col: str = "_pos") -> DataFrame:
    """Add the 0-based position of each row in the total ordering ``order``."""
    spark = df.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    ranged = ranged.checkpoint(eager=True)
    pid = F.spark_partition_id()
    local_idx = F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), _INDEX_BITS)
    counts = {r["_pid"]: r["count"] for r in
              ranged.groupBy(pid.alias("_pid")).count().collect()}
    n_parts = ranged.rdd.getNumPartitions()
    offsets, running = [], 0
    for p in range(n_parts):
        offsets.append(running)
        running += counts.get(p, 0)
    offset = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]), pid + F.lit(1)) \
        if offsets else F.lit(0).cast("long")
    return ranged.withColumn(out_col, offset + local_idx)


def exact_ntile(df: DataFrame, n: int, value_col: str, key_col: str, out_col: str,
                partition_by: list[str] | None = None) -> DataFrame:
    """Add ``out_col`` = NTILE(n) OVER ([PARTITION BY ...] ORDER BY value_col DESC NULLS FIRST, key_col ASC).

    Rows of one group that agree in value and key get one bucket."""
    groups = partition_by or []
    value = F.struct(*groups, F.col(value_col).alias("_v")).alias("_value")
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("_n")).checkpoint()
    within = Window.partitionBy(*([F.col("_value")[c] for c in groups] or [F.lit(0)]))
    running = within.orderBy(F.col("_value")["_v"].desc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    ends = counts.select("_value", (F.sum("_n").over(running) - F.col("_n")).alias("_start"), "_n", F.sum("_n").over(within).alias("_total"))
    places = ends.withColumns({"_first": bucket_of_position(F.col("_start"), F.col("_total"), n),
                               "_last": bucket_of_position(F.col("_start") + F.col("_n") - 1, F.col("_total"), n)}).checkpoint()

    torn = bounded_broadcast(places.where("_first < _last"))
    keys = df.select(value, F.col(key_col).alias("_key")).join(torn, "_value")
    keys = global_positions(keys, [F.col("_value"), F.col("_key").asc_nulls_first()])
    begins = keys.groupBy("_value").agg(F.min("_pos").alias("_from"))
    position = F.col("_start") + F.col("_pos") - F.col("_from")
    opens = (position > F.col("_start")) & (bucket_of_position(position, F.col("_total"), n) > bucket_of_position(position - 1, F.col("_total"), n))
    edges = keys.join(bounded_broadcast(begins), "_value").where(opens).groupBy("_value").agg(F.collect_list("_key").alias("_edges"))

    found = places.join(edges, "_value", "left").select("_value", "_first", "_edges").checkpoint()
    later = F.coalesce(F.size(F.filter("_edges", lambda edge: edge <= F.col(key_col))), F.lit(0))
    later = F.when(F.col("_edges").isNull(), 0).otherwise(later)
    return (df.withColumn("_value", value).join(bounded_broadcast(found), "_value")
            .withColumn(out_col, (F.col("_first") + later).cast("int")).drop("_value", "_first", "_edges"))


def _at_or_after(value: Column, key: Column, edge_value, edge_key, value_desc_nulls_first: bool):
    """Row (value, key) is at or after edge (edge_value, edge_key) in the ordering
    value DESC NULLS FIRST (or ASC NULLS LAST), key ASC."""
    if edge_value is None:
        after_value = value.isNotNull()
        same_value = value.isNull()
    else:
        ev = F.lit(edge_value)
        after_value = (value < ev) if value_desc_nulls_first else (value > ev)
        after_value = F.coalesce(after_value, F.lit(not value_desc_nulls_first))
        same_value = F.coalesce(value == ev, F.lit(False))
    return after_value | (same_value & (key >= F.lit(edge_key)))


def approx_ntile(df: DataFrame, n: int, value_col: str, key_col: str, out_col: str,
                 sample_size: int = 100_000, seed: int = 17) -> DataFrame:
    """Approximate NTILE(n) over ``value_col DESC NULLS FIRST, key_col ASC``."""
    total = df.count()
    if total == 0:
        return df.withColumn(out_col, F.lit(None).cast("int"))
    fraction = min(1.0, sample_size / total)
    sample = df.select(value_col, key_col)
    if fraction < 1.0:
        sample = sample.sample(withReplacement=False, fraction=fraction, seed=seed)
    keys = sample.orderBy(F.col(value_col).desc_nulls_first(), F.col(key_col).asc()).collect()
    m = len(keys)
    q, r = divmod(total, n)
    edges = []
    for b in range(1, n):
        start = b * (q + 1) if b <= r else r * (q + 1) + (b - r) * q
        idx = min(m - 1, int(round(start * m / total)))
        if m and start < total:
            edges.append((keys[idx][value_col], keys[idx][key_col]))
    bucket = F.lit(1)
    for ev, ek in edges:
        bucket = bucket + F.when(
            _at_or_after(F.col(value_col), F.col(key_col), ev, ek, True), 1).otherwise(0)
    return df.withColumn(out_col, bucket.cast("int"))
