"""Helpers shared by operators: size-checked broadcast, lineage cuts and calls side by side."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.session import ensure_checkpoint_dir

# Dimension-like tables are broadcast only below this many rows.
BROADCAST_ROW_LIMIT = 2_000_000

T = TypeVar("T")


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` only when it is proven to hold at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows.  Above the bound the frame is
    returned as is, and Spark (with adaptive execution) picks a shuffle join.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the session's reliable checkpoint folder."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def null_safe_join_key(left: DataFrame, right: DataFrame, key: str):
    """Join condition that matches NULL keys to each other."""
    return left[key].eqNullSafe(right[key])


def side_by_side(*calls: Callable[[], T]) -> list[T]:
    """The results of independent calls, up to four of which run their Spark jobs at the same time.

    Many short jobs in a row, as in model fits, leave most of a cluster waiting."""
    inherit = inheritable_thread_target(SparkSession.active())
    with ThreadPoolExecutor(min(len(calls), 4)) as pool:
        return [f.result() for f in [pool.submit(inherit(call)) for call in calls]]
