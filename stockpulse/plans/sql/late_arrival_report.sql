-- late_arrival_report: expected result in DuckDB SQL over the input tables, as of 2026-03-08 12:00.
WITH lines AS (SELECT DISTINCT * FROM sales_history)
SELECT source, (CAST(timezone('UTC', recorded_at) AS DATE) - date)::INTEGER AS lag_days,
       count(*)::BIGINT AS lines, coalesce(sum(coalesce(units_sold, 0)), 0)::BIGINT AS units
FROM lines GROUP BY 1, 2
