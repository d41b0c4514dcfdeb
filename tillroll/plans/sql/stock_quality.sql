-- uses: clean_stock
-- Silver stock profile.
SELECT CAST(sum(CAST(is_negative_stock AS INTEGER)) AS BIGINT) AS negative_rows,
  CAST(sum(CAST(is_out_of_stock AS INTEGER)) AS BIGINT) AS out_of_stock_rows,
  CAST(sum(CAST(is_at_risk AS INTEGER)) AS BIGINT) AS at_risk_rows
FROM clean_stock
