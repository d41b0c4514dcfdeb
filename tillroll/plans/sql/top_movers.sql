-- uses: fact_sales
-- Top 10 products and top 10 stores by effective units.
WITH e AS (SELECT * FROM fact_sales WHERE coalesce(is_valid AND NOT is_cancelled, false)),
p AS (SELECT 'product' AS dimension, product_id AS id, CAST(sum(quantity) AS BIGINT) AS units,
        round(sum(net_amount), 2) AS net_sales FROM e WHERE product_id IS NOT NULL GROUP BY product_id),
s AS (SELECT 'store' AS dimension, store_id AS id, CAST(sum(quantity) AS BIGINT) AS units,
        round(sum(net_amount), 2) AS net_sales FROM e WHERE store_id IS NOT NULL GROUP BY store_id),
u AS (SELECT * FROM p UNION ALL SELECT * FROM s),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY dimension ORDER BY units DESC, id) AS INTEGER) AS rank FROM u)
SELECT dimension, id, units, net_sales, rank FROM r WHERE rank <= 10
