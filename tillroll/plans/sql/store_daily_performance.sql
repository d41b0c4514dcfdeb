-- uses: fact_sales, clean_stores
-- Per store and sale date, with the store's city and format.
WITH agg AS (
  SELECT store_id, sale_date,
    CAST(count(*) AS BIGINT) AS total_orders,
    CAST(count(*) FILTER (WHERE coalesce(is_valid AND NOT is_cancelled, false)) AS BIGINT) AS effective_orders,
    CAST(coalesce(sum(quantity) FILTER (WHERE coalesce(is_valid AND NOT is_cancelled, false)), 0) AS BIGINT) AS units_sold,
    round(sum(net_amount_recognized), 2) AS net_sales,
    round(sum(refund_amount_total), 2) AS refunds,
    round(sum(net_amount_after_returns), 2) AS net_after_returns
  FROM fact_sales GROUP BY store_id, sale_date)
SELECT a.store_id, a.sale_date, s.city, s.store_format, a.total_orders, a.effective_orders,
  a.units_sold, a.net_sales, a.refunds, a.net_after_returns
FROM agg a LEFT JOIN clean_stores s ON a.store_id = s.store_id
