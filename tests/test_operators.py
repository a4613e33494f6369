"""Edge cases of the operators on small hand-made rows (all made up for the tests)."""

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from fleetpulse.functions.hashing import md5_hash32, row_fingerprint, split_from_hash
from fleetpulse.functions.json_fields import json_number
from fleetpulse.functions.numeric import with_exact_ratio
from fleetpulse.functions.scoring import predicted_class, risk_tier
from fleetpulse.operators import curate as cur
from fleetpulse.operators import features as feat
from fleetpulse.operators import monitoring as mon
from fleetpulse.operators import quality as dq
from fleetpulse.operators import reports as rep
from fleetpulse.operators import scoring as sc
from fleetpulse.operators import quantiles
from fleetpulse.operators.quantiles import approx_ntile, exact_ntile
from fleetpulse.schemas import SCORES_SCHEMA, SNAPSHOT_NAMES, SNAPSHOT_SCHEMA

UTC = dt.timezone.utc
DAY = dt.date(2026, 9, 1)


def snapshot_rows(spark, rows):
    """Snapshot rows from dicts; unspecified columns are NULL."""
    base = {n: None for n in SNAPSHOT_NAMES}
    base.update({"snapshot_date": DAY, "loaded_at": dt.datetime(2026, 9, 2, tzinfo=UTC)})
    out = []
    for r in rows:
        d = dict(base)
        d.update(r)
        out.append(tuple(d[n] for n in SNAPSHOT_NAMES))
    return spark.createDataFrame(out, SNAPSHOT_SCHEMA)


def dim(spark):
    return spark.createDataFrame([("Tractor", "Motorized-Road"), ("Trailer", "Non-Motorized")],
                                 "asset_type string, asset_class string")


def test_utilisation_rule_bounds(spark):
    vals = [Decimal("-0.1"), Decimal("0"), Decimal("100"), Decimal("101"), None]
    rows = snapshot_rows(spark, [{"asset_id": f"A{i}", "asset_type": "Tractor", "utilization_rate_pct": v}
                                 for i, v in enumerate(vals)])
    got = sorted(r["detail"] for r in dq.invalid_utilization_violations(rows).collect())
    assert got == ["-0.1", "101.0"]


def test_null_type_fires_two_rules_and_duplicates_once(spark):
    rows = snapshot_rows(spark, [
        {"asset_id": "N1", "asset_type": None},
        {"asset_id": "D1", "asset_type": "Tractor"}, {"asset_id": "D1", "asset_type": "Tractor"},
        {"asset_id": "D1", "asset_type": "Tractor"},
        {"asset_id": "S1", "asset_type": "Trailer "},  # trailing space: not in the dimension
        {"asset_id": "OK", "asset_type": "Trailer"},
    ])
    v = dq.quality_violations(rows, dim(spark)).collect()
    rules = sorted((r["asset_id"], r["rule_violated"], r["detail"]) for r in v)
    assert ("N1", "missing_asset_type", "asset_type is null") in rules
    assert ("N1", "unknown_asset_type", None) in rules
    assert rules.count(("D1", "duplicate_asset_id", "count>1")) == 1
    assert ("S1", "unknown_asset_type", "Trailer ") in rules
    empty_q = spark.createDataFrame([], "asset_id string")
    kept = [r["asset_id"] for r in cur.curated_rows(rows, dim(spark), empty_q).collect()]
    assert kept == ["OK"]


def test_curation_drops_quarantine_history_and_null_ids(spark):
    rows = snapshot_rows(spark, [{"asset_id": "A1", "asset_type": "Tractor"},
                                 {"asset_id": "A2", "asset_type": "Tractor"},
                                 {"asset_id": None, "asset_type": "Tractor"}])
    history = spark.createDataFrame([("A2",), (None,)], "asset_id string")
    assert [r["asset_id"] for r in cur.curated_rows(rows, dim(spark), history).collect()] == ["A1"]


def test_recent_window_excludes_exactly_one_hour(spark):
    now = dt.datetime(2026, 7, 3, 1, 0, tzinfo=UTC)
    log = spark.createDataFrame(
        [(1, "A", "r1", None, now - dt.timedelta(minutes=59)),
         (2, "B", "r1", None, now - dt.timedelta(minutes=60))],
        "quarantine_id long, asset_id string, rule_violated string, detail string, quarantined_at timestamp")
    got = dq.recent_rule_counts(log, now).collect()
    assert [(r["rule_violated"], r["violation_count"]) for r in got] == [("r1", 1)]


def test_flags_exact_y_only(spark):
    rows = snapshot_rows(spark, [{"asset_id": f"A{i}", "open_recall_flag": f, "critical_fault_code_flag": f}
                                 for i, f in enumerate(["Y", "N", "y", None, " "])])
    got = [r["open_recall_flag_num"] for r in feat.encode_flags(rows).orderBy("asset_id").collect()]
    assert got == [1, 0, 0, 0, 0]


def test_exact_ratio_rounding(spark):
    df = spark.createDataFrame([(1, 3), (1, 16), (1, 2000), (5, 0), (None, 4), (-1, 16), (2, None)],
                               "a int, b int")
    got = [r["r"] for r in with_exact_ratio(df, "r", "a", "b", 3, 0, 0).collect()]
    assert got == [Decimal("0.333"), Decimal("0.063"), Decimal("0.001"), None, None, Decimal("-0.063"), None]


def test_cohort_zscore(spark):
    df = spark.createDataFrame([("a", 0), ("a", 2), ("a", 4), ("b", 3), ("b", 3), ("c", 5), ("c", None)],
                               "t string, v int")
    z = feat.cohort_zscore(df, "v", ["t"], "z").collect()
    got = sorted((r["t"], r["v"], r["z"]) for r in z if r["v"] is not None)
    assert got == [("a", 0, -1.0), ("a", 2, 0.0), ("a", 4, 1.0), ("b", 3, None), ("b", 3, None), ("c", 5, None)]


def test_exact_ntile_matches_definition(spark):
    vals = [None, 60, 50, 40, 30, 20, 10]
    df = spark.createDataFrame([(f"A{i}", v, DAY) for i, v in enumerate(vals)],
                               "asset_id string, days_since_last_maintenance int, snapshot_date date")
    got = {r["asset_id"]: r["q"] for r in
           exact_ntile(df, 5, "days_since_last_maintenance", "asset_id", "q", ["snapshot_date"]).collect()}
    assert [got[f"A{i}"] for i in range(7)] == [1, 1, 2, 2, 3, 4, 5]


def _brute_ntile(rows, n):
    order = sorted(rows, key=lambda r: (r[1] is not None, -(r[1] or 0), r[0]))
    total = len(order)
    q, rem = divmod(total, n)
    out, pos = {}, 0
    for b in range(1, n + 1):
        size = q + 1 if b <= rem else q
        for r in order[pos:pos + size]:
            out[r[0]] = b
        pos += size
    return out


def test_exact_and_approx_ntile_on_many_ties(spark):
    rnd = random.Random(7)
    rows = [(f"K{i:05d}", rnd.choice([None, 1, 2, 3, 3, 3, 7, 30])) for i in range(3001)]
    df = spark.createDataFrame(rows, "asset_id string, days_since_last_maintenance int").repartition(5)
    expected = _brute_ntile(rows, 5)
    exact = {r["asset_id"]: r["q"] for r in exact_ntile(df, 5, "days_since_last_maintenance", "asset_id", "q").collect()}
    assert exact == expected
    approx = {r["asset_id"]: r["q"] for r in
              approx_ntile(df, 5, "days_since_last_maintenance", "asset_id", "q", sample_size=1500).collect()}
    order = sorted(rows, key=lambda r: (r[1] is not None, -(r[1] or 0), r[0]))
    buckets = [approx[r[0]] for r in order]
    assert buckets == sorted(buckets)
    assert all(abs(approx[k] - expected[k]) <= 1 for k in expected)


def test_ntile_orders_only_the_keys_of_torn_values(spark, monkeypatch):
    rows = [(f"K{i:04d}", i // 100, DAY if i % 2 else None) for i in range(2000)] + [("Z", None, None)]
    df = spark.createDataFrame(rows, "asset_id string, days int, snapshot_date date")
    ordered = []
    plain = quantiles.global_positions
    monkeypatch.setattr(quantiles, "global_positions", lambda keys, *a: ordered.append(keys.count()) or plain(keys, *a))
    got = {r["asset_id"]: r["q"] for r in exact_ntile(df, 7, "days", "asset_id", "q", ["snapshot_date"]).collect()}
    for day in (DAY, None):
        mine = [(k, v) for k, v, d in rows if d == day]
        assert {k: got[k] for k, _ in mine} == _brute_ntile([(k, None if v is None else v + 1) for k, v in mine], 7)
    assert ordered[0] <= 2 * 6 * 50 < len(rows)  # at most six torn values of fifty rows on each date


def test_hash_splits(spark):
    df = spark.createDataFrame([("A1",), ("A2",), ("A5",), ("A6",)], "asset_id string")
    h = md5_hash32(F.col("asset_id"))
    got = {r["asset_id"]: (r["h"], r["s"], r["u"]) for r in df.select(
        "asset_id", h.alias("h"), split_from_hash(h, "signed").alias("s"),
        split_from_hash(h, "uniform").alias("u")).collect()}
    assert got["A1"] == (670185446, "train", "train")
    assert got["A2"] == (-960629002, "train", "test")
    assert got["A5"] == (-957155023, "train", "validation")
    assert got["A6"] == (188569097, "test", "test")


def test_class_and_tier_use_unrounded_probability(spark):
    df = spark.createDataFrame([(0.49,), (0.5,), (0.51,), (0.60,), (0.599996,), (0.35,), (0.15,), (0.149,), (None,)],
                               "p double")
    got = df.select(predicted_class(F.col("p")).alias("c"), risk_tier(F.col("p")).alias("t")).collect()
    assert [r["c"] for r in got] == [0, 0, 1, 1, 1, 0, 0, 0, None]
    assert [r["t"] for r in got] == ["High", "High", "High", "Critical", "High", "High", "Medium", "Low", "Low"]


def test_score_upsert(spark):
    t0 = dt.datetime(2026, 1, 1, tzinfo=UTC)
    t1 = dt.datetime(2027, 1, 2, tzinfo=UTC)
    old = spark.createDataFrame([("A", "v0", Decimal("0.10000"), 0, "Low", "brake", t0),
                                 ("B", "v0", Decimal("0.20000"), 0, "Medium", "tires", t0)], SCORES_SCHEMA)
    new = spark.createDataFrame([("B", "v1", None, None, "Low", None, t1),
                                 ("C", "v1", Decimal("0.70000"), 1, "Critical", None, t1)], SCORES_SCHEMA)
    got = {r["asset_id"]: r for r in sc.upsert_scores(old, new).collect()}
    assert got["A"]["model_version"] == "v0" and got["A"]["top_contributing_feature"] == "brake"
    assert got["B"]["model_version"] == "v1" and got["B"]["predicted_probability"] is None
    assert got["B"]["top_contributing_feature"] == "tires"
    assert got["C"]["top_contributing_feature"] is None
    again = {r["asset_id"]: tuple(r) for r in sc.upsert_scores(sc.upsert_scores(old, new), new).collect()}
    assert again == {k: tuple(v) for k, v in got.items()}


def test_drift_rounding_and_flag(spark):
    base = spark.createDataFrame([("f", Decimal("100")), ("z", Decimal("0"))], "feature_name string, baseline_mean decimal(24,12)")
    for cur_mean, pct, flag in [("115", "15.00", False), ("115.004", "15.00", False),
                                ("115.005", "15.01", True), ("80", "-20.00", True)]:
        means = spark.createDataFrame([("f", Decimal(cur_mean)), ("z", Decimal("3"))],
                                      "feature_name string, current_mean decimal(24,12)")
        rows = {r["feature_name"]: r for r in mon.drift_rows(means, base).collect()}
        assert rows["f"]["pct_change"] == Decimal(pct) and rows["f"]["drift_flag"] is flag
        assert rows["z"]["pct_change"] is None and rows["z"]["drift_flag"] is None


def test_backtest_example(spark):
    pairs = [(1, 1), (1, 1), (1, 0), (0, 1), (0, 0), (1, None)]
    df = spark.createDataFrame([("v", c, a) for c, a in pairs],
                               "model_version string, predicted_class smallint, actual_failure_within_30d smallint")
    r = rep.model_quality_backtest(df).first()
    assert r["scored_assets"] == 6 and r["accuracy"] == 0.5 and r["precision"] == 0.5
    assert abs(r["recall"] - 2 / 3) < 1e-12


def test_json_number(spark):
    docs = ['{"auc":0.8,"recall":"0.9"}', '{n: 1}', '{"status":"pending"}', None, '{"auc":1e-2}']
    df = spark.createDataFrame([(d,) for d in docs], "doc string")
    got = df.select(json_number(F.col("doc"), "auc").alias("a"), json_number(F.col("doc"), "recall").alias("r")).collect()
    assert [r["a"] for r in got] == [0.8, None, None, None, 0.01]
    assert [r["r"] for r in got] == [None, None, None, None, None]


def test_fingerprint_laws(spark):
    rows = snapshot_rows(spark, [{"asset_id": "A1", "asset_type": "x"}, {"asset_id": "A1", "asset_type": "x"},
                                 {"asset_id": "A1", "asset_type": "x "}, {"asset_id": "A1", "asset_type": ""},
                                 {"asset_id": "A1", "asset_type": None}, {"asset_id": "A1", "asset_type": "X"}])
    types = {f.name: f.dataType for f in SNAPSHOT_SCHEMA.fields}
    fps = [r["fp"] for r in rows.select(row_fingerprint(SNAPSHOT_NAMES, types).alias("fp")).collect()]
    assert fps[0] == fps[1] and len(set(fps)) == 5 and all(len(f) == 64 for f in fps)


def test_dedup_latest_keeps_ties_and_drops_copies(spark):
    t1 = dt.datetime(2026, 9, 2, tzinfo=UTC)
    t2 = dt.datetime(2026, 10, 20, tzinfo=UTC)
    rows = snapshot_rows(spark, [
        {"asset_id": "A", "asset_type": "x", "loaded_at": t1},
        {"asset_id": "A", "asset_type": "y", "loaded_at": t2},
        {"asset_id": "A", "asset_type": "y", "loaded_at": t2},
        {"asset_id": "A", "asset_type": "z", "loaded_at": t2},
        {"asset_id": None, "asset_type": "x", "loaded_at": t2},
    ])
    got = sorted(r["asset_type"] for r in cur.dedup_latest(rows).collect())
    assert got == ["y", "z"]
