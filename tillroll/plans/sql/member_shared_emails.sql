-- uses: clean_members
-- Email hashes held by two or more distinct members.
SELECT email_hash, CAST(count(DISTINCT customer_id) AS BIGINT) AS members,
  list_sort(list(DISTINCT customer_id)) AS customer_ids
FROM clean_members WHERE email_hash IS NOT NULL
GROUP BY email_hash HAVING count(DISTINCT customer_id) >= 2
