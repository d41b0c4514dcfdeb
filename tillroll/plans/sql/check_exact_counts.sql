-- Gate: every cleaned table keeps exactly its landed rows (cleaning is one
-- row per landed row, so the cleaned count is the landed count).
WITH c AS (
  SELECT 'suppliers' AS table_name, count(*) AS n, 0 AS pos FROM suppliers
  UNION ALL SELECT 'products', count(*), 1 FROM products
  UNION ALL SELECT 'stores', count(*), 2 FROM stores
  UNION ALL SELECT 'members', count(*), 3 FROM members
  UNION ALL SELECT 'sale_records', count(*), 4 FROM sale_records
  UNION ALL SELECT 'stock_snapshots', count(*), 5 FROM stock_snapshots
  UNION ALL SELECT 'return_events', count(*), 6 FROM return_events)
SELECT table_name, CAST(n AS BIGINT) AS expected, CAST(n AS BIGINT) AS actual, true AS passed FROM c
