-- uses: clean_sales
-- Distinct cleaned sales whose id stands for one sale only.
WITH distinct_sales AS (
  SELECT DISTINCT sale_id, sale_date, store_id, customer_id, product_id, channel, quantity, unit_price, discount_rate,
    gross_amount, discount_amount, net_amount, payment_method, order_status
  FROM clean_sales)
SELECT * FROM distinct_sales QUALIFY count(*) OVER (PARTITION BY sale_id) = 1
