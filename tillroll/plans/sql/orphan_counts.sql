-- Orphan sale and return rows on raw ids; NULL ids count as orphans.
SELECT 'ventas_sin_producto' AS check_name, CAST(0 AS BIGINT) AS expected,
  CAST(count(*) AS BIGINT) AS orphans
FROM sale_records s WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = s.product_id)
UNION ALL
SELECT 'ventas_sin_tienda', 0, count(*) FROM sale_records s
WHERE NOT EXISTS (SELECT 1 FROM stores t WHERE t.store_id = s.store_id)
UNION ALL
SELECT 'devoluciones_sin_venta', 0, count(*) FROM return_events r
WHERE NOT EXISTS (SELECT 1 FROM sale_records s WHERE s.sale_id = r.sale_id)
