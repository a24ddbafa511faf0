-- moving_average_backtest: expected result in DuckDB SQL over the input tables, as of 2026-03-08 12:00.
WITH lines AS (SELECT DISTINCT * FROM sales_history),
daily AS (
  SELECT product_id, date, sum(coalesce(units_sold, 0))::BIGINT AS units FROM lines GROUP BY 1, 2
)
SELECT f.product_id, f.forecast_7d, coalesce(a.actual_7d, 0)::BIGINT AS actual_7d,
       f.forecast_7d - coalesce(a.actual_7d, 0) AS error,
       CASE WHEN coalesce(a.actual_7d, 0) <> 0 THEN abs(f.forecast_7d - a.actual_7d) / a.actual_7d END AS abs_pct_error
FROM (SELECT product_id, round_even(avg(units) FILTER (WHERE rn <= 7) * 7 * 10, 0) / 10 AS forecast_7d
      FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY date DESC) AS rn
            FROM daily WHERE date <= DATE '2026-02-28') GROUP BY 1) f
LEFT JOIN (SELECT product_id, sum(units) AS actual_7d FROM daily
           WHERE date > DATE '2026-02-28' AND date <= DATE '2026-03-07' GROUP BY 1) a USING (product_id)
