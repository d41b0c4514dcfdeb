-- uses: fact_sales, clean_stock, clean_products
-- Effective sales by category and the last count of the product in the store.
WITH spans AS (
  SELECT *, lead(snapshot_date) OVER (PARTITION BY store_id, product_id ORDER BY snapshot_date, inventory_id) AS next_date
  FROM clean_stock WHERE snapshot_date IS NOT NULL),
names AS (SELECT product_id, min(category) AS category FROM clean_products GROUP BY product_id)
SELECT n.category,
  CASE WHEN s.stock_on_hand IS NULL OR s.reorder_point IS NULL THEN NULL WHEN s.stock_on_hand = 0 THEN 'agotado'
       WHEN s.stock_on_hand <= s.reorder_point THEN 'riesgo_quiebre' ELSE 'disponible' END AS stock_status,
  count(*) AS sales, CAST(sum(f.quantity) AS BIGINT) AS units_sold, round(sum(f.net_amount_recognized), 2) AS net_sales
FROM fact_sales f
LEFT JOIN spans s ON f.store_id = s.store_id AND f.product_id = s.product_id
  AND f.sale_date >= s.snapshot_date AND (s.next_date IS NULL OR f.sale_date < s.next_date)
LEFT JOIN names n ON f.product_id = n.product_id
WHERE f.is_valid AND NOT f.is_cancelled
GROUP BY ALL
