-- uses: clean_sales
-- Pairs of products in one member's purchases of one day.
WITH items AS (
  SELECT DISTINCT customer_id, sale_date, product_id FROM clean_sales
  WHERE is_valid AND NOT is_cancelled AND customer_id IS NOT NULL AND sale_date IS NOT NULL),
held AS (SELECT product_id, count(*) AS baskets FROM items GROUP BY product_id)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets_together,
  any_value(x.baskets) AS baskets_a, any_value(y.baskets) AS baskets_b,
  count(*)::DOUBLE * (SELECT count(*) FROM (SELECT DISTINCT customer_id, sale_date FROM items))
    / (any_value(x.baskets)::DOUBLE * any_value(y.baskets)) AS lift
FROM items a JOIN items b ON a.customer_id = b.customer_id AND a.sale_date = b.sale_date AND a.product_id < b.product_id
JOIN held x ON x.product_id = a.product_id JOIN held y ON y.product_id = b.product_id
GROUP BY a.product_id, b.product_id
