-- Keys occurring more than once in each raw table; identical when all rows agree.
SELECT 'suppliers' AS table_name, supplier_id AS key_value, CAST(count(*) AS BIGINT) AS occurrences,
  count(DISTINCT suppliers) = 1 AS identical_rows
FROM suppliers WHERE supplier_id IS NOT NULL GROUP BY supplier_id HAVING count(*) >= 2
UNION ALL SELECT 'products', product_id, count(*), count(DISTINCT products) = 1
FROM products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) >= 2
UNION ALL SELECT 'stores', store_id, count(*), count(DISTINCT stores) = 1
FROM stores WHERE store_id IS NOT NULL GROUP BY store_id HAVING count(*) >= 2
UNION ALL SELECT 'members', customer_id, count(*), count(DISTINCT members) = 1
FROM members WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) >= 2
UNION ALL SELECT 'sale_records', sale_id, count(*), count(DISTINCT sale_records) = 1
FROM sale_records WHERE sale_id IS NOT NULL GROUP BY sale_id HAVING count(*) >= 2
UNION ALL SELECT 'stock_snapshots', inventory_id, count(*), count(DISTINCT stock_snapshots) = 1
FROM stock_snapshots WHERE inventory_id IS NOT NULL GROUP BY inventory_id HAVING count(*) >= 2
UNION ALL SELECT 'return_events', return_id, count(*), count(DISTINCT return_events) = 1
FROM return_events WHERE return_id IS NOT NULL GROUP BY return_id HAVING count(*) >= 2
