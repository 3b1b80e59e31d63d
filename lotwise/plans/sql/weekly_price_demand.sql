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
         FROM matched GROUP BY warehouse_id, sku, expire_epoch)
SELECT DISTINCT f.sku, pr.org_id, coalesce(pr.base_price, pr.price) AS base_price, pr.list_cost,
       prod.storage_type, pr.price_code, prod.cuisine, prod.category_code, f.sold_this_week, f.sold_last_week,
       CAST(round(CAST(f.sold_this_week + f.sold_last_week AS DECIMAL(20, 0)) / 14, 0) AS BIGINT) AS daily_sold_qty
FROM forecasts f
JOIN sites s ON s.site_id = f.site_id
JOIN products prod ON prod.sku = f.sku
LEFT JOIN prices pr ON pr.sku = f.sku AND pr.org_id = s.org_id
WHERE f.week_start = DATE '2022-07-26' AND upper(f.selling_local) = 'Y' AND f.sku IN (SELECT sku FROM pool)
  AND prod.cuisine IN ('chinese', 'mainstream', 'japanese', 'korean')
  AND left(prod.category_code, 2) NOT IN ('01', '02')
