-- uses: fact_sales, clean_products, clean_suppliers
-- Per distinct supplier: products, effective units and net, refunds, refund rate.
WITH sup AS (
  SELECT supplier_id, min(supplier_name) AS supplier_name, min(lead_time_days) AS lead_time_days,
    min(reliability_score) AS reliability_score
  FROM clean_suppliers GROUP BY supplier_id),
byp AS (
  SELECT product_id,
    sum(CASE WHEN coalesce(is_valid AND NOT is_cancelled, false) THEN quantity ELSE 0 END) AS units,
    sum(net_amount_recognized) AS net, sum(refund_amount_total) AS refunds
  FROM fact_sales GROUP BY product_id),
per AS (
  SELECT p.supplier_id, count(*) AS products, sum(b.units) AS units, sum(b.net) AS net,
    sum(b.refunds) AS refunds
  FROM clean_products p LEFT JOIN byp b ON p.product_id = b.product_id
  GROUP BY p.supplier_id)
SELECT s.supplier_id, s.supplier_name, s.lead_time_days, s.reliability_score,
  CAST(coalesce(per.products, 0) AS BIGINT) AS products,
  CAST(coalesce(per.units, 0) AS BIGINT) AS units_sold,
  round(coalesce(per.net, 0.0), 2) AS net_sales,
  round(coalesce(per.refunds, 0.0), 2) AS refunds,
  CASE WHEN coalesce(per.net, 0.0) <> 0 THEN coalesce(per.refunds, 0.0) / per.net END AS refund_rate
FROM sup s LEFT JOIN per ON s.supplier_id = per.supplier_id
