-- Per UTC extract day: new sales, corrections and the lag of the new ones.
WITH d AS (
  SELECT DISTINCT sale_id, sale_date, extracted_at FROM sale_deltas),
t AS (
  SELECT d.*, CAST(timezone('UTC', extracted_at) AS DATE) AS extract_date,
    NOT EXISTS (SELECT 1 FROM sale_records s WHERE s.sale_id = d.sale_id) AS is_new,
    CASE WHEN regexp_full_match(sale_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN try_cast(sale_date AS DATE) END AS sd
  FROM d)
SELECT extract_date,
  CAST(count(DISTINCT sale_id) FILTER (WHERE is_new) AS BIGINT) AS new_sales,
  CAST(count(DISTINCT sale_id) FILTER (WHERE NOT is_new) AS BIGINT) AS corrections,
  min(sd) FILTER (WHERE is_new) AS earliest_new_sale_date,
  CAST(extract_date - min(sd) FILTER (WHERE is_new) AS INTEGER) AS max_lag_days
FROM t GROUP BY extract_date
