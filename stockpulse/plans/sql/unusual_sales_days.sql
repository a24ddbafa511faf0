-- unusual_sales_days: expected result in DuckDB SQL over the input tables.
WITH daily AS (
  SELECT product_id, date, sum(coalesce(units_sold, 0))::BIGINT AS units
  FROM (SELECT DISTINCT * FROM sales_history) GROUP BY 1, 2
),
seen AS (
  SELECT *, count(*) OVER w AS n, avg(units) OVER w AS usual_units, stddev_samp(units) OVER w AS usual_std,
         (sum(units) OVER w)::HUGEINT AS s, (sum(units::HUGEINT * units) OVER w)::HUGEINT AS q
  FROM daily WINDOW w AS (PARTITION BY product_id ORDER BY date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
)
SELECT product_id, date, units, usual_units, usual_std, CASE WHEN 30 * units > s THEN 'high' ELSE 'low' END AS kind
FROM seen WHERE n = 30 AND (30 * units - s) * (30 * units - s) * 29 > 270 * (30 * q - s * s)
