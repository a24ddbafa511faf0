-- recent_trend: expected result in DuckDB SQL over the input tables, as of 2026-03-08 12:00.
WITH lines AS (SELECT DISTINCT * FROM sales_history),
daily AS (
  SELECT product_id, date, sum(coalesce(units_sold, 0))::BIGINT AS units FROM lines GROUP BY 1, 2
),
train AS (
  SELECT product_id, date, isodow(date)::INTEGER - 1 AS dow, month(date)::INTEGER AS month,
         day(date)::INTEGER AS day, lag7, lag14, roll7,
         CASE WHEN isodow(date) >= 6 THEN 1 ELSE 0 END AS is_weekend, units AS label
  FROM (
    SELECT product_id, date, units,
           row_number() OVER w - 1 AS pos,
           lag(units, 7) OVER w AS lag7, lag(units, 14) OVER w AS lag14,
           avg(units) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS roll7
    FROM daily WINDOW w AS (PARTITION BY product_id ORDER BY date)
  ) WHERE pos >= 14
)
SELECT product_id, count(*)::BIGINT AS n,
       CASE WHEN count(*) < 5 THEN 'Stable' WHEN (12 * (2 * sum(x * label)::HUGEINT - (count(*) - 1)::HUGEINT * sum(label)::HUGEINT)) > (count(*)::HUGEINT * (count(*)::HUGEINT * count(*) - 1)) THEN '↑ Rising' WHEN (12 * (2 * sum(x * label)::HUGEINT - (count(*) - 1)::HUGEINT * sum(label)::HUGEINT)) < -(count(*)::HUGEINT * (count(*)::HUGEINT * count(*) - 1)) THEN '↓ Falling' ELSE '→ Stable' END AS trend
FROM (SELECT product_id, label,
             row_number() OVER (PARTITION BY product_id ORDER BY date) - 1 AS x
      FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY date DESC) AS rn FROM train)
      WHERE rn <= 30)
GROUP BY 1
