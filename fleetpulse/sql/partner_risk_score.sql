-- Risk of shipping partners per month: open shipments, returns and cost against the month's other partners.
WITH l AS (
    SELECT DISTINCT * FROM lineitem WHERE l_suppkey IS NOT NULL AND l_shipdate < DATE '2001-10-01'
),
x AS (
    SELECT l.*, p_retailprice, date_trunc('month', l_shipdate)::DATE AS month,
           isfinite(l_extendedprice) AND isfinite(l_discount) AND isfinite(l_quantity) AND isfinite(p_retailprice) AS priced
    FROM l LEFT JOIN part ON p_partkey = l_partkey
),
m AS (
    SELECT l_suppkey AS partner, month, count(*) AS shipments,
           count(*) FILTER (l_linestatus = 'O') / count(*) AS delay_risk,
           count(*) FILTER (l_returnflag = 'R') / count(*) AS quality_risk,
           sum(l_extendedprice * (1 - l_discount)) FILTER (priced)
               / nullif(sum(l_quantity * p_retailprice) FILTER (priced), 0) AS cost_ratio
    FROM x GROUP BY l_suppkey, month
),
z AS (
    SELECT *, CASE WHEN min(delay_risk) OVER w < max(delay_risk) OVER w
                   THEN (delay_risk - avg(delay_risk) OVER w) / stddev_samp(delay_risk) OVER w END AS z1,
           CASE WHEN min(quality_risk) OVER w < max(quality_risk) OVER w
                THEN (quality_risk - avg(quality_risk) OVER w) / stddev_samp(quality_risk) OVER w END AS z2,
           CASE WHEN min(cost_ratio) OVER w < max(cost_ratio) OVER w
                THEN (cost_ratio - avg(cost_ratio) OVER w) / stddev_samp(cost_ratio) OVER w END AS z3
    FROM m WINDOW w AS (PARTITION BY month)
),
s AS (SELECT *, round((coalesce(z1, 0) + coalesce(z2, 0) + coalesce(z3, 0)) / 3, 6) AS risk_score FROM z)
SELECT partner, month, shipments, delay_risk, quality_risk, cost_ratio, risk_score, risk_score > 1.0 AS escalate FROM s
