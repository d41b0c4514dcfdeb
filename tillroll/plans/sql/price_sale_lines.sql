-- uses: clean_sales
-- Recomputed line amounts in exact decimals, rounded half away from zero
-- from the unrounded products.
WITH x AS (
  SELECT sale_id, gross_amount, discount_amount, net_amount,
    CAST(quantity AS DECIMAL(12, 0)) * CAST(unit_price AS DECIMAL(20, 6)) AS g,
    CAST(quantity AS DECIMAL(12, 0)) * CAST(unit_price AS DECIMAL(20, 6))
      * CAST(discount_rate AS DECIMAL(20, 6)) AS d
  FROM clean_sales),
y AS (
  SELECT *, CAST(round(g, 2) AS DOUBLE) AS eg, CAST(round(d, 2) AS DOUBLE) AS ed,
    CAST(round(g - d, 2) AS DOUBLE) AS en
  FROM x)
SELECT sale_id, eg AS expected_gross, ed AS expected_discount, en AS expected_net,
  (abs(gross_amount - eg) <= 0.005 AND abs(discount_amount - ed) <= 0.005
   AND abs(net_amount - en) <= 0.005) AS amounts_match
FROM y
