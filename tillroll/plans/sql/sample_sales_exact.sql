-- uses: clean_sales
-- The 1000 eligible sale ids with the smallest SHA-256 of '0:' || sale_id.
WITH e AS (SELECT DISTINCT sale_id FROM clean_sales WHERE quantity > 0 AND sale_id IS NOT NULL),
h AS (SELECT sale_id, sha256('0:' || sale_id) AS h FROM e)
SELECT sale_id, CAST(rk AS INTEGER) AS sample_rank FROM (
  SELECT sale_id, row_number() OVER (ORDER BY h, sale_id) AS rk FROM h) t
WHERE rk <= 1000
