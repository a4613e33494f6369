"""Demand forecasts and safety stock per item and shipping region.

A single item sells rarely, so its own history is mostly chance.  Each forecast is
the item's average daily demand, drawn towards the mean of all items by the share
of their differences that chance explains (credibility weighting); the forecasts'
sum stays that of the history.  Safety stock is a multiple of the expected spread
of demand.  The multiple is the one that would have covered demand at the service
level in past periods of the same length, so no distribution is assumed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.operators.common import cut_lineage

HORIZONS = (7, 14, 30)
HISTORY_MONTHS = 24


def supplier_regions(supplier: DataFrame, nation: DataFrame, region: DataFrame) -> DataFrame:
    """(s_suppkey, region): one row per supplier whose region is known."""
    return (supplier.join(nation, F.col("s_nationkey") == F.col("n_nationkey"))
            .join(region, F.col("n_regionkey") == F.col("r_regionkey"))
            .groupBy("s_suppkey").agg(F.min("r_name").alias("region")))


def daily_demand(lines: DataFrame, regions: DataFrame, before: dt.date) -> DataFrame:
    """(item, region, day, units, squares) of the order lines shipped before a date.

    Repeated lines count once.  Lines without an item, a day or a finite positive
    quantity are left out.  Days are summed per supplier before the join, so that
    a supplier with very many lines is small there."""
    day, quantity = F.to_date("l_shipdate"), F.col("l_quantity")
    valid = F.col("l_partkey").isNotNull() & (day < F.lit(before)) & (quantity > 0) & (quantity < float("inf"))
    per_supplier = (lines.where(valid).dropDuplicates()
                    .groupBy(F.col("l_partkey").alias("item"), "l_suppkey", day.alias("day"))
                    .agg(F.sum(quantity).alias("units"), F.sum(quantity * quantity).alias("squares")))
    return (per_supplier.join(regions, F.col("l_suppkey") == F.col("s_suppkey"), "left")
            .groupBy("item", "region", "day").agg(F.sum("units").alias("units"), F.sum("squares").alias("squares")))


def forecast(daily: DataFrame, start: dt.date, horizons: tuple[int, ...] = HORIZONS,
             service_level: float = 0.95) -> DataFrame:
    """Per item, region and horizon: past units, expected units from ``start`` on, safety stock."""
    daily = cut_lineage(daily)
    since = F.add_months(F.lit(start), -HISTORY_MONTHS)
    recent = F.col("day") >= since
    past = lambda column: F.sum(F.when(recent, F.col(column)).otherwise(0.0))
    pairs = cut_lineage(daily.groupBy("item", "region").agg(past("units").alias("history_units"),
                                                            past("squares").alias("squares")))
    # If orders arrive at random, the squares of their quantities sum to the variance of their total.
    overall = pairs.agg(F.count(F.lit(1)).alias("pairs"), F.avg("history_units").alias("mean"),
                        F.var_pop("history_units").alias("variance"), F.avg("squares").alias("chance"),
                        F.first(F.datediff(F.lit(start), since)).alias("days")).first()
    own = max(0.0, 1.0 - overall["chance"] / overall["variance"]) if overall["variance"] else 0.0
    days = overall["days"] or 1

    def expected(horizon):
        return (own * F.col("history_units") + (1 - own) * F.lit(overall["mean"])) * horizon / F.lit(days)

    def spread(horizon):
        return F.sqrt((own * F.col("squares") + (1 - own) * F.lit(overall["chance"])) * horizon / F.lit(days))

    cover = _cover(daily.where(recent), pairs, start, days, overall["pairs"], horizons, service_level, expected, spread)
    entries = [F.struct(F.lit(h).alias("horizon_days"), expected(F.lit(h)).alias("forecast_units"),
                        (F.lit(cover[h]) * spread(F.lit(h))).alias("safety_stock_units")) for h in horizons]
    return (pairs.select("item", "region", "history_units", F.inline(F.array(*entries)))
            .select("item", "region", "horizon_days", "history_units", "forecast_units", "safety_stock_units"))


def _cover(recent: DataFrame, pairs: DataFrame, start: dt.date, days: int, n_pairs: int, horizons: tuple[int, ...],
           service_level: float, expected, spread) -> dict[int, float]:
    """Per horizon, the multiple of the spread that covered demand in past periods.

    Periods without demand never need cover, so they are counted, not built."""
    age = F.datediff(F.lit(start), "day") - 1
    periods = F.array(*(F.struct(F.lit(h).alias("horizon"), F.floor(age / h).alias("period"), F.lit(days // h).alias("of"))
                        for h in horizons))
    demand = (recent.select("item", "region", "units", F.inline(periods)).where("period < of")
              .groupBy("item", "region", "horizon", "period").agg(F.sum("units").alias("units")))
    known = pairs.select(F.col("item").alias("_item"), F.col("region").alias("_region"), "history_units", "squares")
    excess = (F.col("units") - expected(F.col("horizon"))) / spread(F.col("horizon"))
    cases = cut_lineage(demand.join(known, (F.col("item") == F.col("_item")) & F.col("region").eqNullSafe(F.col("_region")))
                        .select("horizon", excess.alias("excess")))
    found = {r["horizon"]: r["count"] for r in cases.groupBy("horizon").count().collect()}
    rank = {h: 1 - (1 - service_level) * n_pairs * (days // h) / found[h] for h in horizons if found.get(h)}
    wanted = {h: r for h, r in rank.items() if r > 0}
    cover = dict.fromkeys(horizons, 0.0)
    if wanted:
        row = cases.agg(*(F.percentile_approx(F.when(F.col("horizon") == h, F.col("excess")), r).alias(str(h))
                          for h, r in wanted.items())).first()
        cover.update({h: max(0.0, row[str(h)]) for h in wanted})
    return cover
