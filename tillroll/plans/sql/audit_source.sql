-- uses: table_census, orphan_counts, source_rule_counts
-- The source audit: seven census rows, three orphan counts, three rule counts.
WITH census AS (
  SELECT 'conteos_por_tabla' AS check_name, table_name, 'informativo' AS expectation,
    row_count AS result
  FROM table_census WHERE table_name <> 'sale_deltas'),
orphans AS (
  SELECT check_name,
    CASE WHEN check_name = 'devoluciones_sin_venta' THEN 'return_events' ELSE 'sale_records' END AS table_name,
    '0' AS expectation, orphans AS result
  FROM orphan_counts),
rules AS (
  SELECT check_name,
    CASE WHEN check_name = 'stock_negativo' THEN 'stock_snapshots' ELSE 'sale_records' END AS table_name,
    expectation, result
  FROM source_rule_counts),
u AS (SELECT * FROM census UNION ALL SELECT * FROM orphans UNION ALL SELECT * FROM rules)
SELECT *, CASE WHEN expectation = '0' THEN result = 0 END AS passed FROM u
