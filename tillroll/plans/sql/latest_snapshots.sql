-- uses: clean_stock
-- The latest dated snapshot of each store and product (ties: greatest id).
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY store_id, product_id
                               ORDER BY snapshot_date DESC, inventory_id DESC) AS rn
  FROM clean_stock WHERE snapshot_date IS NOT NULL) t
WHERE rn = 1
