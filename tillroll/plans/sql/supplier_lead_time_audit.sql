-- uses: clean_stock, clean_products, clean_suppliers
-- For each count of zero that follows no other zero, the days to the next count above zero.
WITH counts AS (
  SELECT store_id, product_id, snapshot_date, arg_max(stock_on_hand, inventory_id) AS stock
  FROM clean_stock WHERE snapshot_date IS NOT NULL AND stock_on_hand IS NOT NULL
  GROUP BY ALL),
seen AS (
  SELECT *, lag(stock) OVER w AS previous,
    min(CASE WHEN stock > 0 THEN snapshot_date END) OVER (w ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS restocked
  FROM counts WHERE stock >= 0 WINDOW w AS (PARTITION BY store_id, product_id ORDER BY snapshot_date)),
gaps AS (
  SELECT p.supplier_id, restocked - snapshot_date AS gap
  FROM seen JOIN (SELECT product_id, min(supplier_id) AS supplier_id FROM clean_products GROUP BY product_id) p USING (product_id)
  WHERE stock = 0 AND coalesce(previous, 1) > 0),
declared AS (SELECT supplier_id, min(lead_time_days) AS lead_time_days FROM clean_suppliers GROUP BY supplier_id)
SELECT d.supplier_id, d.lead_time_days, count(gap) AS restocks, avg(gap) AS mean_gap_days,
  avg(gap) - d.lead_time_days AS excess_days, count(*) FILTER (WHERE gap > d.lead_time_days) AS late_restocks,
  count(*) FILTER (WHERE g.supplier_id IS NOT NULL AND gap IS NULL) AS open_stockouts
FROM declared d LEFT JOIN gaps g ON d.supplier_id = g.supplier_id
GROUP BY d.supplier_id, d.lead_time_days
