SELECT sku, warehouse_id, location_no,
       CAST(SUM(quantity + allocated_qty) AS BIGINT) AS on_hand, COUNT(*) AS moves
FROM inventory_moves
WHERE location_no IS NOT NULL
GROUP BY sku, warehouse_id, location_no
