-- uses: fact_sales
-- Rows and money by payment method and order status.
SELECT payment_method, order_status, CAST(count(*) AS BIGINT) AS orders,
  round(sum(gross_amount), 2) AS gross_sales, round(sum(net_amount_recognized), 2) AS net_sales,
  round(sum(refund_amount_total), 2) AS refunds
FROM fact_sales GROUP BY payment_method, order_status
