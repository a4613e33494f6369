"""Approximate jobs against brute-force computations on the sf0.01 tables."""

import math

from fleetpulse import jobs
from fleetpulse.operators.monitoring import PROFILE_FEATURES
from fleetpulse.sources.tables import Tables


def test_feature_quantiles_within_rank_tolerance(spark, sf001):
    raw = Tables(spark, sf001).fleet_snapshot().select("snapshot_date", *PROFILE_FEATURES).collect()
    values = {}
    for r in raw:
        for f in PROFILE_FEATURES:
            if r[f] is not None:
                values.setdefault((r["snapshot_date"], f), []).append(float(r[f]))
    got = jobs.approx_feature_quantiles(spark, sf001).collect()
    assert len(got) == len({r["snapshot_date"] for r in raw}) * len(PROFILE_FEATURES)
    for row in got:
        vals = sorted(values.get((row["snapshot_date"], row["feature_name"]), []))
        n = len(vals)
        for q, col in ((0.1, "q10"), (0.5, "q50"), (0.9, "q90")):
            v = row[col]
            if n == 0:
                assert v is None
                continue
            assert v in vals
            lo = vals.index(v) + 1
            hi = n - vals[::-1].index(v)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1, (row, col)


def test_approx_quintile_close_to_exact(spark, sf001):
    exact = {r["asset_id"]: r["maintenance_recency_quintile"] for r in
             jobs.maintenance_recency_quintile(spark, sf001).collect()}
    approx = {r["asset_id"]: r["maintenance_recency_quintile"] for r in
              jobs.approx_recency_quintile(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    assert all(abs(exact[k] - approx[k]) <= 1 for k in exact)
    assert sum(exact[k] != approx[k] for k in exact) <= math.ceil(0.01 * len(exact)) * 8
