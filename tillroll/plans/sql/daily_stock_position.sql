-- uses: clean_stock
-- Stock of each store on every day: each product's latest count so far.
WITH days AS (
  SELECT store_id, CAST(unnest(generate_series(CAST(min(snapshot_date) AS TIMESTAMP),
    CAST((SELECT max(snapshot_date) FROM clean_stock) AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS stock_date
  FROM clean_stock WHERE snapshot_date IS NOT NULL GROUP BY store_id),
spans AS (
  SELECT *, lead(snapshot_date) OVER (PARTITION BY store_id, product_id ORDER BY snapshot_date, inventory_id) AS next_date
  FROM clean_stock WHERE snapshot_date IS NOT NULL)
SELECT d.store_id, d.stock_date, count(*) AS products,
  CAST(coalesce(sum(s.stock_on_hand), 0) AS BIGINT) AS units_on_hand,
  count(*) FILTER (WHERE is_out_of_stock) AS out_of_stock, count(*) FILTER (WHERE is_at_risk) AS at_risk
FROM days d JOIN spans s ON d.store_id IS NOT DISTINCT FROM s.store_id
  AND d.stock_date >= s.snapshot_date AND (s.next_date IS NULL OR d.stock_date < s.next_date)
GROUP BY d.store_id, d.stock_date
