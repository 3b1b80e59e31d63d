SELECT sku, warehouse_id, move_id, inbound_id,
       DATE '1970-01-01' + CAST(floor(moved_epoch / 86400.0) AS INTEGER) AS receipt_date
FROM (SELECT *, row_number() OVER (PARTITION BY sku, warehouse_id ORDER BY move_id DESC) AS rn
      FROM inventory_moves WHERE move_type = 'RECEIVE')
WHERE rn = 1
