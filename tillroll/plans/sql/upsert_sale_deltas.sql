-- Landed sales merged with the latest extracted version of each sale id.
WITH v AS (
  SELECT DISTINCT * FROM sale_deltas),
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY sale_id ORDER BY extracted_at DESC) AS rn FROM v) t
  WHERE rn = 1)
SELECT s.*, CAST(NULL AS TIMESTAMPTZ) AS applied_at FROM sale_records s
WHERE NOT EXISTS (SELECT 1 FROM cur WHERE cur.sale_id = s.sale_id)
UNION ALL
SELECT sale_id, sale_date, store_id, customer_id, product_id, channel, quantity, unit_price,
  discount_rate, gross_amount, discount_amount, net_amount, payment_method, order_status,
  extracted_at AS applied_at
FROM cur
