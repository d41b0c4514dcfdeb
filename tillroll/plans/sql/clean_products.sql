-- Cleaned product master.
SELECT
  trim(product_id, ' ') AS product_id,
  trim(sku, ' ') AS sku,
  trim(product_name, ' ') AS product_name,
  trim(category, ' ') AS category,
  trim(subcategory, ' ') AS subcategory,
  trim(brand, ' ') AS brand,
  trim(supplier_id, ' ') AS supplier_id,
  CAST(unit_cost AS DOUBLE) AS unit_cost,
  CAST(unit_price AS DOUBLE) AS unit_price,
  CASE WHEN regexp_full_match(launch_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       THEN try_cast(launch_date AS DATE) END AS launch_date,
  CAST(is_active AS BOOLEAN) AS is_active,
  TIMESTAMP '2026-10-01 00:00:00' AS processed_at,
  'silver' AS layer
FROM products
