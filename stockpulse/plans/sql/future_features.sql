-- future_features: expected result in DuckDB SQL over the input tables, as of 2026-03-08 12:00.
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
SELECT h.product_id, DATE '2026-03-08' + k::INTEGER AS forecast_date,
       isodow(DATE '2026-03-08' + k::INTEGER)::INTEGER - 1 AS dow, month(DATE '2026-03-08' + k::INTEGER)::INTEGER AS month,
       day(DATE '2026-03-08' + k::INTEGER)::INTEGER AS day,
       CASE WHEN isodow(DATE '2026-03-08' + k::INTEGER) >= 6 THEN 1 ELSE 0 END AS is_weekend,
       h.lag7, h.lag14, h.roll7
FROM (
  SELECT product_id,
         coalesce(max(label) FILTER (WHERE rn = 7)::DOUBLE, avg(label)) AS lag7,
         coalesce(max(label) FILTER (WHERE rn = 14)::DOUBLE, avg(label)) AS lag14,
         avg(label) FILTER (WHERE rn <= 7) AS roll7
  FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY date DESC) AS rn FROM train) GROUP BY 1
) h, range(1, 8) t(k)
