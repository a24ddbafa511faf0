-- revenue_abc_classes: expected result in DuckDB SQL over the input tables, as of 2026-03-08 12:00.
WITH lines AS (SELECT DISTINCT * FROM sales_history),
products AS (
  SELECT product_id, sum(coalesce(revenue, units_sold * selling_price, 0))::DECIMAL(38,2) AS revenue FROM lines GROUP BY 1
),
ranked AS (
  SELECT *, row_number() OVER w AS revenue_rank, greatest(revenue, 0) AS earned, sum(greatest(revenue, 0)) OVER () AS total,
         sum(greatest(revenue, 0)) OVER (w ROWS UNBOUNDED PRECEDING) AS upto
  FROM products WINDOW w AS (ORDER BY revenue DESC, product_id)
)
SELECT product_id, revenue, revenue_rank, CASE WHEN total <> 0 THEN upto::DOUBLE / total::DOUBLE END AS cumulative_share,
       CASE WHEN revenue <= 0 THEN 'C' WHEN (upto - earned) * 5 < total * 4 THEN 'A'
            WHEN (upto - earned) * 20 < total * 19 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
