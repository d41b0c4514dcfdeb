-- uses: clean_members
-- Customer dimension with age in whole years as of 2026-09-30, by the
-- calendar-month rule (31-day months for the day part; no day part when the
-- days of month are equal or both are month ends).
SELECT customer_id, member_code, first_name, last_name, gender, birth_date,
  CAST(floor((
    (year(DATE '2026-09-30') - year(birth_date)) * 12
    + (month(DATE '2026-09-30') - month(birth_date))
    + CASE WHEN day(birth_date) = day(DATE '2026-09-30')
             OR (birth_date = last_day(birth_date) AND DATE '2026-09-30' = last_day(DATE '2026-09-30'))
           THEN 0
           ELSE (day(DATE '2026-09-30') - day(birth_date)) / 31.0 END
  ) / 12) AS BIGINT) AS age,
  city, loyalty_segment, registration_date, email_hash,
  TIMESTAMP '2026-10-01 00:00:00' AS processed_at, 'gold' AS layer
FROM clean_members
