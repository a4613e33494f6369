"""Properties checked on generated inputs."""

from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetpulse import jobs
from fleetpulse.functions.hashing import md5_hash32, split_from_hash
from fleetpulse.functions.numeric import with_exact_ratio
from fleetpulse.operators import quality as dq
from fleetpulse.sources.tables import Tables

pairs = st.lists(st.tuples(st.integers(-10 ** 9, 10 ** 9), st.integers(-10 ** 6, 10 ** 6)),
                 min_size=1, max_size=40)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=pairs, places=st.integers(0, 6))
def test_exact_ratio_equals_decimal_rounding(spark, rows, places):
    df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(rows)], "i int, a long, b long")
    got = {r["i"]: r["r"] for r in with_exact_ratio(df, "r", "a", "b", places, 0, 0, 38).collect()}
    for i, (a, b) in enumerate(rows):
        expected = None
        if b != 0:
            exact = Decimal(a).scaleb(places) / Decimal(b)  # |a| < 10**16, so 28 digits are exact enough
            q, r = divmod(abs(a) * 10 ** places, abs(b))
            q += 1 if 2 * r >= abs(b) else 0
            expected = Decimal(-q if (a < 0) != (b < 0) else q).scaleb(-places)
            assert abs(exact - expected.scaleb(places)) <= Decimal("0.5")
        assert got[i] == expected


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(ids=st.lists(st.text(min_size=0, max_size=12), min_size=1, max_size=60, unique=True),
       parts=st.integers(1, 7))
def test_split_ignores_partitioning(spark, ids, parts):
    df = spark.createDataFrame([(i,) for i in ids], "asset_id string")
    h = md5_hash32(F.col("asset_id"))
    one = {r[0]: r[1] for r in df.select("asset_id", split_from_hash(h, "uniform")).collect()}
    many = {r[0]: r[1] for r in df.repartition(parts).select("asset_id", split_from_hash(h, "uniform")).collect()}
    assert one == many


def test_every_raw_id_is_curated_or_quarantined(spark, sf001):
    t = Tables(spark, sf001)
    rows = t.snapshot_rows("2026-09-01")
    raw_ids = {r[0] for r in rows.where("asset_id IS NOT NULL").select("asset_id").distinct().collect()}
    curated = {r[0] for r in jobs.curated_snapshot(spark, sf001, columns=["asset_id"]).collect()}
    quarantined = {r[0] for r in dq.quality_violations(rows, t.asset_type_dim()).select("asset_id").collect()}
    quarantined |= {r[0] for r in t.quarantine_log().select("asset_id").collect()}
    assert raw_ids <= curated | quarantined and not curated & quarantined
