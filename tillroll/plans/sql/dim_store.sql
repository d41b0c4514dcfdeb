-- uses: clean_stores
-- Store dimension.
SELECT store_id, store_name, city, region, store_format, opening_date,
  is_active AS store_is_active,
  TIMESTAMP '2026-10-01 00:00:00' AS processed_at, 'gold' AS layer
FROM clean_stores
