-- Cleaned return events with the return validity flag.
SELECT *,
  (returned_quantity > 0 AND refund_amount >= 0) AS is_valid_return,
  TIMESTAMP '2026-10-01 00:00:00' AS processed_at,
  'silver' AS layer
FROM (
  SELECT
    trim(return_id, ' ') AS return_id,
    trim(sale_id, ' ') AS sale_id,
    CASE WHEN regexp_full_match(return_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN try_cast(return_date AS DATE) END AS return_date,
    trim(store_id, ' ') AS store_id,
    nullif(trim(customer_id, ' '), '') AS customer_id,
    trim(product_id, ' ') AS product_id,
    CAST(returned_quantity AS INTEGER) AS returned_quantity,
    trim(return_reason, ' ') AS return_reason,
    CASE WHEN isnan(refund_amount) THEN NULL ELSE refund_amount END AS refund_amount,
    trim(return_channel, ' ') AS return_channel
  FROM return_events
) r
