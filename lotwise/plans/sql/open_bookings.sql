WITH pl AS (SELECT DISTINCT * FROM lot_placements
             WHERE expire_epoch IS NOT NULL AND expire_epoch <> 0 AND location_type IN (3, 4)),
wh AS (SELECT site_id AS warehouse_id, time_zone FROM sites WHERE is_active = 1),
p AS (SELECT * FROM products WHERE check_shelf_life = 1 AND storage_class IN (1, 2, 3) AND category_id > 299),
matched AS (
  SELECT pl.warehouse_id, pl.sku, pl.expire_epoch, m.quantity + m.allocated_qty AS units
  FROM pl JOIN wh USING (warehouse_id) JOIN p USING (sku)
  JOIN inventory_moves m ON m.sku = pl.sku AND m.warehouse_id = pl.warehouse_id AND m.location_no = pl.location_no
  WHERE pl.expire_epoch - 86400 * p.reminder_limit <= 1658934000
    AND 1658934000 < pl.expire_epoch - 86400 * p.outbound_limit),
pool AS (SELECT warehouse_id, sku, expire_epoch, CAST(SUM(units) AS BIGINT) AS quantity
         FROM matched GROUP BY warehouse_id, sku, expire_epoch),
cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY updated_at DESC) AS rn
                 FROM order_lines) WHERE rn = 1)
SELECT sku, org_id, CAST(SUM(quantity) AS BIGINT) AS booking
FROM cur
WHERE payment_mode = 'F' AND delivery_day >= DATE '2022-07-26' AND sku IN (SELECT sku FROM pool)
GROUP BY sku, org_id
