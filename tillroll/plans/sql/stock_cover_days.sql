-- uses: latest_snapshots, fact_sales
-- Days of stock cover per store and product over the 2025-10-01..2026-09-30 period.
WITH sold AS (
  SELECT store_id, product_id, sum(quantity) AS units FROM fact_sales
  WHERE coalesce(is_valid AND NOT is_cancelled, false)
    AND sale_date BETWEEN DATE '2025-10-01' AND DATE '2026-09-30'
  GROUP BY store_id, product_id)
SELECT l.store_id, l.product_id, l.stock_on_hand,
  coalesce(s.units, 0) / 365.0 AS daily_units,
  CASE WHEN coalesce(s.units, 0) <> 0 THEN l.stock_on_hand / (s.units / 365.0) END AS cover_days
FROM latest_snapshots l LEFT JOIN sold s ON l.store_id = s.store_id AND l.product_id = s.product_id
