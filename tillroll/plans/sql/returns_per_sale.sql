-- uses: clean_returns
-- Totals of valid returns per sale id.
SELECT sale_id,
  CAST(sum(returned_quantity) AS BIGINT) AS returned_units,
  sum(refund_amount) AS refund_total,
  CAST(count(*) AS BIGINT) AS return_events
FROM clean_returns
WHERE is_valid_return
GROUP BY sale_id
