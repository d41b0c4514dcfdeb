-- uses: fact_sales, clean_stock, clean_products
-- Units sold over average daily units on hand, from the first to the last effective sale, per store and category.
WITH period AS (
  SELECT coalesce(min(sale_date), DATE '0001-01-01') AS first_day, coalesce(max(sale_date), DATE '9999-12-31') AS last_day
  FROM fact_sales WHERE coalesce(is_valid AND NOT is_cancelled, false)),
cat AS (SELECT product_id, min(category) AS category FROM clean_products GROUP BY product_id),
sold AS (
  SELECT f.store_id, c.category, CAST(sum(f.quantity) AS BIGINT) AS units
  FROM fact_sales f LEFT JOIN cat c ON f.product_id = c.product_id
  WHERE coalesce(f.is_valid AND NOT f.is_cancelled, false)
    AND f.sale_date IS NOT NULL
  GROUP BY f.store_id, c.category),
daily AS (
  SELECT s.store_id, c.category, s.snapshot_date, sum(s.stock_on_hand) AS on_hand
  FROM clean_stock s LEFT JOIN cat c ON s.product_id = c.product_id
  WHERE s.snapshot_date BETWEEN (SELECT first_day FROM period) AND (SELECT last_day FROM period) AND s.stock_on_hand IS NOT NULL
  GROUP BY s.store_id, c.category, s.snapshot_date),
held AS (
  SELECT store_id, category, count(*) AS days, avg(on_hand) AS avg_on_hand
  FROM daily GROUP BY store_id, category)
SELECT coalesce(sold.store_id, held.store_id) AS store_id,
  CASE WHEN sold.units IS NOT NULL THEN sold.category ELSE held.category END AS category,
  CAST(coalesce(sold.units, 0) AS BIGINT) AS units_sold,
  CAST(coalesce(held.days, 0) AS BIGINT) AS snapshot_days,
  held.avg_on_hand AS avg_units_on_hand,
  CASE WHEN held.avg_on_hand > 0 THEN coalesce(sold.units, 0) / held.avg_on_hand END AS turnover
FROM sold FULL OUTER JOIN held
  ON sold.store_id IS NOT DISTINCT FROM held.store_id AND sold.category IS NOT DISTINCT FROM held.category
