-- Raw rule breaches at the source.
SELECT 'ventas_cantidad_invalida' AS check_name, 'tolerated' AS expectation,
  CAST(count(*) FILTER (WHERE quantity <= 0) AS BIGINT) AS result FROM sale_records
UNION ALL SELECT 'ventas_descuento_extremo', 'tolerated', count(*) FILTER (WHERE discount_rate > 0.80) FROM sale_records
UNION ALL SELECT 'stock_negativo', '0', count(*) FILTER (WHERE stock_on_hand < 0) FROM stock_snapshots
