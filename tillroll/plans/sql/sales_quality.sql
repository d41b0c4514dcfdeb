-- uses: clean_sales
-- Silver sales profile.
SELECT CAST(sum(CAST(is_bad_quantity AS INTEGER)) AS BIGINT) AS bad_quantity,
  CAST(sum(CAST(is_extreme_discount AS INTEGER)) AS BIGINT) AS extreme_discount,
  CAST(sum(CAST(is_guest AS INTEGER)) AS BIGINT) AS guest,
  CAST(sum(CAST(is_cancelled AS INTEGER)) AS BIGINT) AS cancelled
FROM clean_sales
