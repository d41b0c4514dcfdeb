-- Row count of every landed table.
SELECT 'suppliers' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM suppliers
UNION ALL SELECT 'products', count(*) FROM products
UNION ALL SELECT 'stores', count(*) FROM stores
UNION ALL SELECT 'members', count(*) FROM members
UNION ALL SELECT 'sale_records', count(*) FROM sale_records
UNION ALL SELECT 'stock_snapshots', count(*) FROM stock_snapshots
UNION ALL SELECT 'return_events', count(*) FROM return_events
UNION ALL SELECT 'sale_deltas', count(*) FROM sale_deltas
