-- uses: clean_sales
-- Daily sales KPIs by date and channel without refunds, as the stream keeps them.
SELECT sale_date, channel,
  CAST(count(*) AS BIGINT) AS total_orders,
  CAST(count(*) FILTER (WHERE coalesce(is_valid AND NOT is_cancelled, false)) AS BIGINT) AS effective_orders,
  CAST(coalesce(sum(quantity) FILTER (WHERE coalesce(is_valid AND NOT is_cancelled, false)), 0) AS BIGINT) AS units_sold,
  round(sum(gross_amount), 2) AS gross_sales,
  round(sum(discount_amount), 2) AS discounts,
  round(sum(CASE WHEN coalesce(is_valid AND NOT is_cancelled, false) THEN net_amount ELSE 0.0 END), 2) AS net_sales
FROM clean_sales
GROUP BY sale_date, channel
