"""The stream that finds repeated ids keeps its counts on disk."""

from fleetpulse.session import new_workspace
from fleetpulse.sources.tables import Tables
from fleetpulse.streaming import jobs as streams


def test_counts_of_ids_are_kept_in_rocksdb(spark, sf0001):
    t, ws = Tables(spark, sf0001), new_workspace(spark, "test")
    provider = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(provider)
    t.fleet_snapshot().limit(50).coalesce(1).write.parquet(f"{ws}/landing")
    rows, repeats = streams.start_quality_checks(spark, f"{ws}/landing", t.asset_type_dim(), f"{ws}/found", f"{ws}/checkpoint")
    for stream in (rows, repeats):
        stream.awaitTermination()
    figures = next(p for p in repeats.recentProgress if p["numInputRows"])["stateOperators"][0]["customMetrics"]
    assert any(name.startswith("rocksdb") for name in figures)
    assert spark.conf.get(provider) == before
