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
s AS (SELECT DISTINCT sku, site_id, day, available_qty, avg_cost FROM stock_snapshots WHERE day <= DATE '2022-07-27'),
last_site AS (SELECT site_id, max(day) AS day FROM s GROUP BY site_id),
stock AS (SELECT s.sku, s.site_id, s.available_qty AS sellable FROM s JOIN last_site USING (site_id, day)
          WHERE s.sku IN (SELECT sku FROM pool)),
cost AS (SELECT sku, site_id, avg_cost FROM s WHERE day = (SELECT max(day) FROM s))
SELECT stock.sku, stock.site_id, stock.sellable, cost.avg_cost
FROM stock LEFT JOIN cost USING (sku, site_id)
