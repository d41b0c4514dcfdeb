-- uses: clean_returns, clean_products
-- Valid returns by product category and reason.
SELECT p.category, r.return_reason,
  CAST(count(*) AS BIGINT) AS return_events,
  CAST(sum(r.returned_quantity) AS BIGINT) AS returned_units,
  round(sum(r.refund_amount), 2) AS refunds
FROM clean_returns r LEFT JOIN (SELECT product_id, min(category) AS category FROM clean_products GROUP BY product_id) p
  ON r.product_id = p.product_id
WHERE r.is_valid_return
GROUP BY p.category, r.return_reason
