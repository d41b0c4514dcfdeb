-- Cleaned members: trimmed, strict dates, email replaced by its SHA-256 hash.
SELECT
  trim(customer_id, ' ') AS customer_id,
  trim(member_code, ' ') AS member_code,
  trim(first_name, ' ') AS first_name,
  trim(last_name, ' ') AS last_name,
  trim(gender, ' ') AS gender,
  CASE WHEN regexp_full_match(birth_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       THEN try_cast(birth_date AS DATE) END AS birth_date,
  trim(city, ' ') AS city,
  trim(loyalty_segment, ' ') AS loyalty_segment,
  CASE WHEN regexp_full_match(registration_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       THEN try_cast(registration_date AS DATE) END AS registration_date,
  sha256(lower(trim(email, ' '))) AS email_hash,
  TIMESTAMP '2026-10-01 00:00:00' AS processed_at,
  'silver' AS layer
FROM members
