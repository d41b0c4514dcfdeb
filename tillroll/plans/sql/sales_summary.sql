-- uses: fact_sales
-- One-row summary of the sales fact.
SELECT CAST(count(*) AS BIGINT) AS total_sales,
  CAST(sum(CAST(is_valid AS INTEGER)) AS BIGINT) AS valid_sales,
  round(sum(net_amount_recognized), 2) AS net_recognized,
  round(sum(refund_amount_total), 2) AS refunds,
  round(sum(net_amount_after_returns), 2) AS net_after_returns
FROM fact_sales
