-- uses: fact_sales, clean_members
-- Registration-month cohorts and the members of each buying in each month.
WITH c AS (
  SELECT customer_id, CAST(date_trunc('month', registration_date) AS DATE) AS cohort_month
  FROM clean_members WHERE registration_date IS NOT NULL),
sz AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1),
act AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', sale_date) AS DATE) AS activity_month
  FROM fact_sales
  WHERE coalesce(is_valid AND NOT is_cancelled, false) AND customer_id IS NOT NULL AND sale_date IS NOT NULL)
SELECT c.cohort_month, a.activity_month, CAST(sz.cohort_size AS BIGINT) AS cohort_size,
  CAST(count(DISTINCT a.customer_id) AS BIGINT) AS active_members,
  count(DISTINCT a.customer_id) / sz.cohort_size AS retention
FROM act a JOIN c ON a.customer_id = c.customer_id JOIN sz ON c.cohort_month = sz.cohort_month
GROUP BY c.cohort_month, a.activity_month, sz.cohort_size
