"""Monthly risk of shipping partners from open shipments, returns and cost.

Each measure is compared with those of all partners in the same month, so a season
in which everybody is late raises nobody's score.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.operators.common import cut_lineage

MEASURES = ("delay_risk", "quality_risk", "cost_ratio")


def _share(condition: Column) -> Column:
    return F.count_if(condition) / F.count(F.lit(1))


def partner_months(lines: DataFrame, parts: DataFrame, before: dt.date) -> DataFrame:
    """Per partner and month of shipping: shipments, share still open, share returned, and
    what was paid against the list price.  Repeated lines count once."""
    shipped = (lines.where(F.col("l_suppkey").isNotNull() & (F.to_date("l_shipdate") < F.lit(before)))
               .dropDuplicates()
               .join(parts.select(F.col("p_partkey").alias("l_partkey"), "p_retailprice"), "l_partkey", "left"))
    priced = F.lit(True)
    for c in ("l_extendedprice", "l_discount", "l_quantity", "p_retailprice"):
        priced = priced & (F.abs(c) < float("inf"))  # NaN is greater than infinity
    paid = F.sum(F.when(priced, F.col("l_extendedprice") * (1 - F.col("l_discount"))))
    listed = F.sum(F.when(priced, F.col("l_quantity") * F.col("p_retailprice")))
    return shipped.groupBy(F.col("l_suppkey").alias("partner"),
                           F.trunc(F.to_date("l_shipdate"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("shipments"),
        _share(F.col("l_linestatus") == "O").alias("delay_risk"),
        _share(F.col("l_returnflag") == "R").alias("quality_risk"),
        F.try_divide(paid, listed).alias("cost_ratio"))


def risk_scores(months: DataFrame, weights: tuple[float, ...] = (1.0, 1.0, 1.0), threshold: float = 1.0) -> DataFrame:
    """Weighted mean of how many standard deviations a partner's measures lie above those of
    its month's partners; a missing measure, or one that is the same for all, counts as average."""
    months = cut_lineage(months)  # read once for the month's figures and once for the partners
    found = months.groupBy("month").agg(*(f(m).alias(f"{name}_{m}") for m in MEASURES for name, f in (
        ("mean", F.avg), ("spread", F.stddev_samp), ("least", F.min), ("most", F.max))))
    score = F.lit(0.0)
    for m, weight in zip(MEASURES, weights, strict=True):
        z = F.try_divide(F.col(m) - F.col(f"mean_{m}"), F.col(f"spread_{m}"))
        differs = F.col(f"least_{m}") < F.col(f"most_{m}")
        score = score + F.lit(weight / sum(weights)) * F.coalesce(F.when(differs, z), F.lit(0.0))
    return (months.join(found, "month").withColumn("risk_score", F.round(score, 6))
            .select("partner", "month", "shipments", *MEASURES, "risk_score",
                    (F.col("risk_score") > threshold).alias("escalate")))
