-- uses: daily_inventory
-- One-row summary of the daily inventory KPIs.
SELECT CAST(sum(out_of_stock) AS BIGINT) AS out_of_stock,
  CAST(sum(at_risk) AS BIGINT) AS at_risk
FROM daily_inventory
