-- Cleaned store master.
SELECT
  trim(store_id, ' ') AS store_id,
  trim(store_name, ' ') AS store_name,
  trim(city, ' ') AS city,
  trim(region, ' ') AS region,
  trim(store_format, ' ') AS store_format,
  CASE WHEN regexp_full_match(opening_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       THEN try_cast(opening_date AS DATE) END AS opening_date,
  CAST(is_active AS BOOLEAN) AS is_active,
  TIMESTAMP '2026-10-01 00:00:00' AS processed_at,
  'silver' AS layer
FROM stores
