-- uses: clean_products, clean_suppliers
-- Product dimension with supplier name and country.
SELECT p.product_id, p.sku, p.product_name, p.category, p.subcategory, p.brand, p.supplier_id,
  s.supplier_name, s.country AS supplier_country, p.unit_cost, p.unit_price, p.launch_date,
  p.is_active AS product_is_active,
  TIMESTAMP '2026-10-01 00:00:00' AS processed_at, 'gold' AS layer
FROM clean_products p LEFT JOIN clean_suppliers s ON p.supplier_id = s.supplier_id
