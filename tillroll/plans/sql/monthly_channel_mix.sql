-- uses: fact_sales
-- Monthly recognised net by channel and each channel's share of the month.
WITH m AS (
  SELECT date_trunc('month', sale_date) AS month, channel,
    sum(net_amount_recognized) AS net,
    CAST(count(*) FILTER (WHERE coalesce(is_valid AND NOT is_cancelled, false)) AS BIGINT) AS effective_orders
  FROM fact_sales WHERE sale_date IS NOT NULL GROUP BY 1, 2)
SELECT CAST(month AS DATE) AS month, channel, round(net, 2) AS net_sales, effective_orders,
  CASE WHEN sum(net) OVER (PARTITION BY month) <> 0
       THEN net / sum(net) OVER (PARTITION BY month) END AS share
FROM m
