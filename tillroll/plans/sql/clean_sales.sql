-- Cleaned sale lines: outer spaces trimmed, blank customer ids NULL, strict
-- dates, NaN money NULL, and the five three-valued flags.
SELECT *,
  customer_id IS NULL AS is_guest,
  quantity <= 0 AS is_bad_quantity,
  discount_rate > 0.80 AS is_extreme_discount,
  order_status = 'cancelada' AS is_cancelled,
  (quantity > 0 AND discount_rate >= 0 AND discount_rate <= 0.80 AND net_amount >= 0
   AND store_id IS NOT NULL AND product_id IS NOT NULL) AS is_valid,
  TIMESTAMP '2026-10-01 00:00:00' AS processed_at,
  'silver' AS layer
FROM (
  SELECT
    trim(sale_id, ' ') AS sale_id,
    CASE WHEN regexp_full_match(sale_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN try_cast(sale_date AS DATE) END AS sale_date,
    trim(store_id, ' ') AS store_id,
    nullif(trim(customer_id, ' '), '') AS customer_id,
    trim(product_id, ' ') AS product_id,
    trim(channel, ' ') AS channel,
    CAST(quantity AS INTEGER) AS quantity,
    CASE WHEN isnan(unit_price) THEN NULL ELSE unit_price END AS unit_price,
    discount_rate,
    CASE WHEN isnan(gross_amount) THEN NULL ELSE gross_amount END AS gross_amount,
    CASE WHEN isnan(discount_amount) THEN NULL ELSE discount_amount END AS discount_amount,
    CASE WHEN isnan(net_amount) THEN NULL ELSE net_amount END AS net_amount,
    trim(payment_method, ' ') AS payment_method,
    trim(order_status, ' ') AS order_status
  FROM sale_records
) s
