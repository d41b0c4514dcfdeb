-- uses: fact_sales
-- Per channel: effective lines, those with a valid return, and refund shares.
WITH e AS (SELECT * FROM fact_sales WHERE coalesce(is_valid AND NOT is_cancelled, false))
SELECT channel, CAST(count(*) AS BIGINT) AS effective_sales,
  CAST(count(*) FILTER (WHERE has_return) AS BIGINT) AS returned_sales,
  count(*) FILTER (WHERE has_return) / count(*) AS return_rate,
  round(sum(net_amount), 2) AS net_sales,
  round(sum(refund_amount_total), 2) AS refunds,
  CASE WHEN sum(net_amount) <> 0 THEN sum(refund_amount_total) / sum(net_amount) END AS refund_share
FROM e GROUP BY channel
