-- uses: upsert_sale_deltas, returns_per_sale
-- Daily sales recomputed from scratch on the sales merged with the extract.
WITH s AS (
  SELECT *,
    (quantity > 0 AND discount_rate >= 0 AND discount_rate <= 0.80 AND net_amount >= 0
     AND store_id IS NOT NULL AND product_id IS NOT NULL) AS is_valid,
    order_status = 'cancelada' AS is_cancelled
  FROM (
    SELECT trim(sale_id, ' ') AS sale_id,
      CASE WHEN regexp_full_match(sale_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
           THEN try_cast(sale_date AS DATE) END AS sale_date,
      trim(store_id, ' ') AS store_id, trim(product_id, ' ') AS product_id,
      trim(channel, ' ') AS channel, CAST(quantity AS INTEGER) AS quantity, discount_rate,
      CASE WHEN isnan(gross_amount) THEN NULL ELSE gross_amount END AS gross_amount,
      CASE WHEN isnan(discount_amount) THEN NULL ELSE discount_amount END AS discount_amount,
      CASE WHEN isnan(net_amount) THEN NULL ELSE net_amount END AS net_amount,
      trim(order_status, ' ') AS order_status
    FROM upsert_sale_deltas) m),
f AS (
  SELECT s.*, coalesce(r.refund_total, 0.0) AS refund,
    coalesce(s.is_valid AND NOT s.is_cancelled, false) AS eff
  FROM s LEFT JOIN returns_per_sale r ON s.sale_id = r.sale_id)
SELECT sale_date, channel,
  CAST(count(*) AS BIGINT) AS total_orders,
  CAST(count(*) FILTER (WHERE eff) AS BIGINT) AS effective_orders,
  CAST(coalesce(sum(quantity) FILTER (WHERE eff), 0) AS BIGINT) AS units_sold,
  round(sum(gross_amount), 2) AS gross_sales,
  round(sum(discount_amount), 2) AS discounts,
  round(sum(CASE WHEN eff THEN net_amount ELSE 0.0 END), 2) AS net_sales,
  round(sum(refund), 2) AS refunds,
  round(sum(CASE WHEN eff THEN net_amount - refund ELSE 0.0 END), 2) AS net_after_returns
FROM f GROUP BY sale_date, channel
