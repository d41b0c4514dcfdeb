-- uses: latest_snapshots
-- Store-product pairs whose latest snapshot is at or below the reorder point.
SELECT store_id, product_id, snapshot_date, inventory_id, stock_on_hand, reorder_point,
  reorder_point - stock_on_hand AS shortfall
FROM latest_snapshots WHERE is_at_risk
