-- Raw date and money values that cleaning turns into NULL, per table and column.
WITH d AS (
  SELECT 'products' AS table_name, 'launch_date' AS column_name, launch_date AS raw FROM products
  UNION ALL SELECT 'stores', 'opening_date', opening_date FROM stores
  UNION ALL SELECT 'members', 'birth_date', birth_date FROM members
  UNION ALL SELECT 'members', 'registration_date', registration_date FROM members
  UNION ALL SELECT 'sale_records', 'sale_date', sale_date FROM sale_records
  UNION ALL SELECT 'stock_snapshots', 'snapshot_date', snapshot_date FROM stock_snapshots
  UNION ALL SELECT 'return_events', 'return_date', return_date FROM return_events),
bad_dates AS (
  SELECT table_name, column_name, raw FROM d
  WHERE raw IS NOT NULL
    AND (NOT regexp_full_match(raw, '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR try_cast(raw AS DATE) IS NULL)),
m AS (
  SELECT 'sale_records' AS table_name, 'unit_price' AS column_name,
    CAST(isnan(unit_price) AS INTEGER) AS nan FROM sale_records
  UNION ALL SELECT 'sale_records', 'gross_amount', CAST(isnan(gross_amount) AS INTEGER) FROM sale_records
  UNION ALL SELECT 'sale_records', 'discount_amount', CAST(isnan(discount_amount) AS INTEGER) FROM sale_records
  UNION ALL SELECT 'sale_records', 'net_amount', CAST(isnan(net_amount) AS INTEGER) FROM sale_records
  UNION ALL SELECT 'return_events', 'refund_amount', CAST(isnan(refund_amount) AS INTEGER) FROM return_events),
bad_money AS (SELECT table_name, column_name, 'NaN' AS raw FROM m WHERE nan = 1),
b AS (SELECT * FROM bad_dates UNION ALL SELECT * FROM bad_money)
SELECT table_name, column_name, CAST(count(*) AS BIGINT) AS bad_values, min(raw COLLATE "binary") AS example
FROM b GROUP BY table_name, column_name
