-- weekday_profile: expected result in DuckDB SQL over the input tables, as of 2026-03-08 12:00.
WITH lines AS (SELECT DISTINCT * FROM sales_history),
daily AS (
  SELECT product_id, date, sum(coalesce(units_sold, 0))::BIGINT AS units FROM lines GROUP BY 1, 2
),
names AS (
  SELECT product_id, arg_min_null(product_name, (date, line_id)) AS product_name,
         arg_min_null(category, (date, line_id)) AS category
  FROM lines GROUP BY 1
)
SELECT nm.category, dayname(d.date) AS weekday, (isodow(d.date) - 1)::INTEGER AS weekday_no,
       avg(d.units) AS avg_units, count(*)::BIGINT AS product_days
FROM daily d JOIN names nm USING (product_id) WHERE nm.category IS NOT NULL GROUP BY 1, 2, 3 ORDER BY 1, 3
