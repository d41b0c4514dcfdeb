-- uses: fact_sales, clean_products, clean_stores
-- Daily-sales measures by product category and store region.
WITH cat AS (SELECT product_id, min(category) AS category FROM clean_products GROUP BY product_id),
reg AS (SELECT store_id, min(region) AS region FROM clean_stores GROUP BY store_id)
SELECT c.category, g.region,
  CAST(count(*) AS BIGINT) AS total_orders,
  CAST(count(*) FILTER (WHERE coalesce(f.is_valid AND NOT f.is_cancelled, false)) AS BIGINT) AS effective_orders,
  CAST(coalesce(sum(f.quantity) FILTER (WHERE coalesce(f.is_valid AND NOT f.is_cancelled, false)), 0) AS BIGINT) AS units_sold,
  round(sum(f.gross_amount), 2) AS gross_sales,
  round(sum(f.net_amount_recognized), 2) AS net_sales,
  round(sum(f.refund_amount_total), 2) AS refunds,
  round(sum(f.net_amount_after_returns), 2) AS net_after_returns
FROM fact_sales f LEFT JOIN cat c ON f.product_id = c.product_id
LEFT JOIN reg g ON f.store_id = g.store_id
GROUP BY c.category, g.region
