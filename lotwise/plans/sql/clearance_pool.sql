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
SELECT pool.warehouse_id, pool.sku, pool.expire_epoch, pool.quantity,
       p.title || '<br>' || p.title_en AS display_name, p.storage_class, p.shelf_life, p.reminder_limit,
       p.outbound_limit,
       CASE WHEN wh.time_zone LIKE '+%' OR wh.time_zone LIKE '-%'
       THEN DATE '1970-01-01' + CAST(floor((pool.expire_epoch + (CASE WHEN wh.time_zone LIKE '-%' THEN -1 ELSE 1 END)
            * (CAST(substr(wh.time_zone, 2, 2) AS INTEGER) * 3600 + CAST(substr(wh.time_zone, 5, 2) AS INTEGER) * 60))
            / 86400.0) AS INTEGER)
       ELSE CAST(timezone(wh.time_zone, to_timestamp(pool.expire_epoch)) AS DATE) END AS expiration_date,
       CAST((DATE '1970-01-01' + CAST(floor((pool.expire_epoch - 86400 * p.outbound_limit) / 86400.0) AS INTEGER))
            - DATE '2022-07-27' AS INTEGER) AS days_to_ship
FROM pool JOIN p USING (sku) JOIN wh USING (warehouse_id)
