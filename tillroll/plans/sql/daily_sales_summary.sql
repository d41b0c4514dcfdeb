-- uses: daily_sales
-- One-row summary of the daily sales KPIs.
SELECT CAST(count(*) AS BIGINT) AS date_channel_groups,
  round(sum(net_sales), 2) AS net_sales,
  round(sum(refunds), 2) AS refunds,
  round(sum(net_after_returns), 2) AS net_after_returns
FROM daily_sales
