-- uses: fact_sales, clean_products
-- Gross margin by category and subcategory over effective lines.
WITH a AS (
  SELECT p.category, p.subcategory, sum(f.quantity) AS units,
    sum(f.net_amount_recognized) AS net, sum(f.quantity * p.unit_cost) AS cost
  FROM fact_sales f JOIN clean_products p ON f.product_id = p.product_id
  WHERE coalesce(f.is_valid AND NOT f.is_cancelled, false)
  GROUP BY p.category, p.subcategory)
SELECT category, subcategory, CAST(units AS BIGINT) AS units_sold,
  round(net, 2) AS net_sales, round(cost, 2) AS cost, round(net - cost, 2) AS margin,
  CASE WHEN net <> 0 THEN (net - cost) / net END AS margin_rate
FROM a
