-- Cleaned supplier master; repeated suppliers stay.
SELECT
  trim(supplier_id, ' ') AS supplier_id,
  trim(supplier_name, ' ') AS supplier_name,
  trim(country, ' ') AS country,
  trim(category_specialty, ' ') AS category_specialty,
  CAST(lead_time_days AS INTEGER) AS lead_time_days,
  CAST(reliability_score AS DOUBLE) AS reliability_score,
  CAST(is_active AS BOOLEAN) AS is_active,
  TIMESTAMP '2026-10-01 00:00:00' AS processed_at,
  'silver' AS layer
FROM suppliers
