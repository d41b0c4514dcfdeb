-- uses: daily_sales, daily_inventory, customer_rfm
-- Gate: each KPI table has at least one row.
SELECT 'daily_sales' AS table_name, CAST(1 AS BIGINT) AS minimum, CAST(count(*) AS BIGINT) AS actual,
  count(*) >= 1 AS passed FROM daily_sales
UNION ALL SELECT 'daily_inventory', 1, count(*), count(*) >= 1 FROM daily_inventory
UNION ALL SELECT 'customer_rfm', 1, count(*), count(*) >= 1 FROM customer_rfm
