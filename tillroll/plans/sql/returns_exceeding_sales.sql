-- uses: clean_sales, returns_per_sale
-- Distinct sale lines whose valid returns exceed units sold or net amount.
WITH d AS (
  SELECT DISTINCT s.sale_id, s.sale_date, s.store_id, s.customer_id, s.product_id, s.channel,
    s.quantity, s.unit_price, s.discount_rate, s.gross_amount, s.discount_amount, s.net_amount,
    s.payment_method, s.order_status, r.returned_units, r.refund_total
  FROM clean_sales s JOIN returns_per_sale r ON s.sale_id = r.sale_id)
SELECT sale_id, quantity, net_amount, returned_units, refund_total,
  coalesce(returned_units > quantity, false) AS units_exceeded,
  coalesce(refund_total > net_amount + 0.005, false) AS refund_exceeded
FROM d
WHERE coalesce(returned_units > quantity, false) OR coalesce(refund_total > net_amount + 0.005, false)
