-- Cleaned stock snapshots with the three overlapping stock flags.
SELECT *,
  stock_on_hand < 0 AS is_negative_stock,
  stock_on_hand = 0 AS is_out_of_stock,
  stock_on_hand <= reorder_point AS is_at_risk,
  TIMESTAMP '2026-10-01 00:00:00' AS processed_at,
  'silver' AS layer
FROM (
  SELECT
    trim(inventory_id, ' ') AS inventory_id,
    CASE WHEN regexp_full_match(snapshot_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN try_cast(snapshot_date AS DATE) END AS snapshot_date,
    trim(store_id, ' ') AS store_id,
    trim(product_id, ' ') AS product_id,
    CAST(stock_on_hand AS INTEGER) AS stock_on_hand,
    CAST(reorder_point AS INTEGER) AS reorder_point,
    CAST(safety_stock AS INTEGER) AS safety_stock,
    trim(stock_status, ' ') AS stock_status
  FROM stock_snapshots
) s
