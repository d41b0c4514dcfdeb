-- uses: fact_sales, clean_stock, sales_summary, daily_sales_summary, inventory_summary, stock_quality
-- Invariants between layers; money may differ by a cent per daily-sales group.
WITH c AS (
  SELECT 'sales_rows' AS check_name, CAST((SELECT count(*) FROM sale_records) AS DOUBLE) AS left_value,
    CAST((SELECT count(*) FROM fact_sales) AS DOUBLE) AS right_value, false AS money
  UNION ALL SELECT 'stock_rows', (SELECT count(*) FROM stock_snapshots), (SELECT count(*) FROM clean_stock), false
  UNION ALL SELECT 'net_recognized', (SELECT net_recognized FROM sales_summary),
    (SELECT net_sales FROM daily_sales_summary), true
  UNION ALL SELECT 'refunds', (SELECT refunds FROM sales_summary), (SELECT refunds FROM daily_sales_summary), true
  UNION ALL SELECT 'net_after_returns', (SELECT net_after_returns FROM sales_summary),
    (SELECT net_after_returns FROM daily_sales_summary), true
  UNION ALL SELECT 'out_of_stock', (SELECT out_of_stock FROM inventory_summary),
    (SELECT out_of_stock_rows FROM stock_quality), false
  UNION ALL SELECT 'at_risk', (SELECT at_risk FROM inventory_summary), (SELECT at_risk_rows FROM stock_quality), false)
SELECT check_name, left_value, right_value,
  coalesce(CASE WHEN money THEN abs(left_value - right_value)
                                <= 0.01 * (SELECT date_channel_groups FROM daily_sales_summary)
                ELSE left_value IS NOT DISTINCT FROM right_value END, false) AS passed
FROM c
