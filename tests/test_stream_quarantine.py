"""Violations found by the stream reach the quarantine log once, also when it stops halfway."""

from contextlib import suppress

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from fleetpulse.operators.quality import quality_violations
from fleetpulse.session import new_workspace
from fleetpulse.sources.sinks import AppendLog
from fleetpulse.sources.tables import Tables
from fleetpulse.streaming import jobs as streams
from fleetpulse.warehouse import Warehouse


def entries(df):
    return sorted((str(r["asset_id"]), r["rule_violated"]) for r in df.select("asset_id", "rule_violated").collect())


def test_a_stopped_stream_repeats_and_loses_no_entry(spark, sf0001, monkeypatch):
    t, ws = Tables(spark, sf0001), new_workspace(spark, "test")
    raw = t.fleet_snapshot()
    raw.repartitionByRange(3, "loaded_at").write.parquet(f"{ws}/landing")
    log = Warehouse.create(spark, sf0001).quarantine_log()
    before = log.read().count()
    run = lambda: streams.run_quality_checks_stream(spark, f"{ws}/landing", t.asset_type_dim(), f"{ws}/found",
                                                    f"{ws}/checkpoint", log=log)

    append, calls = AppendLog.append, []

    def stops_after_writing(self, rows, key):
        append(self, rows, key)
        calls.append(key)
        if len(calls) in (2, 3):
            raise RuntimeError("stopped for the test")

    monkeypatch.setattr(AppendLog, "append", stops_after_writing)
    with pytest.raises(Exception, match="stopped for the test"):
        run()
    for q in spark.streams.active:  # the other stream stops or ends by itself
        with suppress(StreamingQueryException):
            q.awaitTermination(60)
    monkeypatch.setattr(AppendLog, "append", append)
    found = run()

    dates = [r[0] for r in raw.select("snapshot_date").distinct().collect()]
    expected = sorted(e for d in dates
                      for e in entries(quality_violations(raw.where(F.col("snapshot_date") == F.lit(d)), t.asset_type_dim())))
    written = log.read()
    assert written.count() == before + len(expected)
    assert written.select("quarantine_id").distinct().count() == written.count()
    assert entries(found) == expected
    known = entries(t.quarantine_log())
    assert sorted(known + expected) == entries(written)
