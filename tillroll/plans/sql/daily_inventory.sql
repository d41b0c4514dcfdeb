-- uses: clean_stock
-- Daily inventory KPIs by snapshot date and store.
SELECT snapshot_date, store_id,
  CAST(count(DISTINCT product_id) AS BIGINT) AS products_tracked,
  CAST(sum(stock_on_hand) AS BIGINT) AS units_on_hand,
  CAST(sum(CAST(is_out_of_stock AS INTEGER)) AS BIGINT) AS out_of_stock,
  CAST(sum(CAST(is_at_risk AS INTEGER)) AS BIGINT) AS at_risk
FROM clean_stock
GROUP BY snapshot_date, store_id
