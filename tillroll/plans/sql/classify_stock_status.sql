-- uses: clean_stock
-- Derived stock status and agreement with the landed one.
WITH d AS (
  SELECT inventory_id, stock_status,
    CASE WHEN stock_on_hand IS NULL OR reorder_point IS NULL THEN NULL
         WHEN stock_on_hand = 0 THEN 'agotado'
         WHEN stock_on_hand <= reorder_point THEN 'riesgo_quiebre'
         ELSE 'disponible' END AS derived_status
  FROM clean_stock)
SELECT inventory_id, derived_status, derived_status = stock_status AS status_matches FROM d
