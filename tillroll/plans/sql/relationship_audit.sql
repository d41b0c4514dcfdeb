-- uses: clean_products, clean_suppliers, clean_sales, clean_stores, clean_members, clean_stock, clean_returns
-- Orphan rows and keys of the seven documented foreign keys on cleaned data.
SELECT 'products' AS child_table, 'supplier_id' AS child_column, 'suppliers' AS parent_table,
  CAST(count(*) AS BIGINT) AS orphan_rows, CAST(count(DISTINCT c.supplier_id) AS BIGINT) AS orphan_keys
FROM clean_products c WHERE NOT EXISTS (SELECT 1 FROM clean_suppliers p WHERE p.supplier_id = c.supplier_id)
UNION ALL
SELECT 'sale_records', 'product_id', 'products', count(*), count(DISTINCT c.product_id)
FROM clean_sales c WHERE NOT EXISTS (SELECT 1 FROM clean_products p WHERE p.product_id = c.product_id)
UNION ALL
SELECT 'sale_records', 'store_id', 'stores', count(*), count(DISTINCT c.store_id)
FROM clean_sales c WHERE NOT EXISTS (SELECT 1 FROM clean_stores p WHERE p.store_id = c.store_id)
UNION ALL
SELECT 'sale_records', 'customer_id', 'members', count(*), count(DISTINCT c.customer_id)
FROM clean_sales c WHERE c.customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM clean_members p WHERE p.customer_id = c.customer_id)
UNION ALL
SELECT 'return_events', 'sale_id', 'sale_records', count(*), count(DISTINCT c.sale_id)
FROM clean_returns c WHERE NOT EXISTS (SELECT 1 FROM clean_sales p WHERE p.sale_id = c.sale_id)
UNION ALL
SELECT 'stock_snapshots', 'product_id', 'products', count(*), count(DISTINCT c.product_id)
FROM clean_stock c WHERE NOT EXISTS (SELECT 1 FROM clean_products p WHERE p.product_id = c.product_id)
UNION ALL
SELECT 'stock_snapshots', 'store_id', 'stores', count(*), count(DISTINCT c.store_id)
FROM clean_stock c WHERE NOT EXISTS (SELECT 1 FROM clean_stores p WHERE p.store_id = c.store_id)
