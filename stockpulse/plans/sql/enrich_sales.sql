-- enrich_sales: expected result in DuckDB SQL over the input tables, as of 2026-03-08 12:00.
WITH lines AS (SELECT DISTINCT * FROM sales_history)
SELECT line_id, date, product_id, units_sold,
       coalesce(revenue, units_sold * selling_price)::DECIMAL(38,2) AS revenue,
       coalesce(profit, units_sold * (selling_price - cost_price))::DECIMAL(38,2) AS profit,
       coalesce(is_weekend, CASE WHEN isodow(date) >= 6 THEN 1 ELSE 0 END)::INTEGER AS is_weekend
FROM lines
