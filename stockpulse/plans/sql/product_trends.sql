-- product_trends: expected result in DuckDB SQL over the input tables, as of 2026-03-08 12:00.
WITH lines AS (SELECT DISTINCT * FROM sales_history),
daily AS (
  SELECT product_id, date, sum(coalesce(units_sold, 0))::BIGINT AS units FROM lines GROUP BY 1, 2
),
series AS (
  SELECT product_id, date, units,
         row_number() OVER (PARTITION BY product_id ORDER BY date) - 1 AS x,
         row_number() OVER (PARTITION BY product_id ORDER BY date DESC) AS rn
  FROM daily
)
SELECT product_id, count(*)::BIGINT AS days,
       CASE WHEN count(*) >= 2 THEN 6.0 * (2 * sum(x * units)::DOUBLE - (count(*) - 1) * sum(units)::DOUBLE)
            / (count(*) * (count(*)::DOUBLE * count(*) - 1)) END AS slope,
       CASE WHEN count(*) < 5 THEN 'Stable' WHEN (12 * (2 * sum(x * units)::HUGEINT - (count(*) - 1)::HUGEINT * sum(units)::HUGEINT)) > (count(*)::HUGEINT * (count(*)::HUGEINT * count(*) - 1)) THEN '↑ Rising' WHEN (12 * (2 * sum(x * units)::HUGEINT - (count(*) - 1)::HUGEINT * sum(units)::HUGEINT)) < -(count(*)::HUGEINT * (count(*)::HUGEINT * count(*) - 1)) THEN '↓ Falling' ELSE '→ Stable' END AS trend
FROM series GROUP BY 1
