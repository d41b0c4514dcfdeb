-- uses: clean_members, fact_sales
-- Members linked by email hash or by name and birth date, with the purchases of the whole person.
WITH RECURSIVE known AS (
  SELECT customer_id, nullif(email_hash, sha256('')) AS email,
    nfc_normalize(lower(nfc_normalize(first_name))) AS first, nfc_normalize(lower(nfc_normalize(last_name))) AS last, birth_date
  FROM clean_members WHERE customer_id IS NOT NULL),
links AS (
  SELECT a.customer_id AS a, b.customer_id AS b FROM known a JOIN known b ON a.email = b.email
  UNION
  SELECT a.customer_id, b.customer_id FROM known a JOIN known b
    ON a.first = b.first AND a.last = b.last AND a.birth_date = b.birth_date
  UNION
  SELECT customer_id, customer_id FROM known),
reached AS (
  SELECT a, b FROM links
  UNION
  SELECT r.a, l.b FROM reached r JOIN links l ON r.b = l.a),
persons AS (SELECT a AS customer_id, min(b) AS person_id, count(*) AS person_records FROM reached GROUP BY a),
bought AS (
  SELECT p.person_id, count(DISTINCT f.sale_id) AS frequency, sum(f.net_amount_after_returns) AS net
  FROM fact_sales f JOIN persons p ON f.customer_id = p.customer_id
  WHERE coalesce(f.is_valid AND NOT f.is_cancelled, false)
  GROUP BY p.person_id)
SELECT p.customer_id, p.person_id, p.person_records,
  coalesce(b.frequency, 0) AS person_frequency, round(coalesce(b.net, 0), 2) AS person_monetary
FROM persons p LEFT JOIN bought b ON p.person_id = b.person_id
