WITH p AS (
  SELECT * FROM products
  WHERE check_shelf_life = 1 AND storage_class = 2 AND category_id BETWEEN 1300 AND 1399),
wh AS (SELECT site_id AS warehouse_id, time_zone FROM sites),
inbound AS (
  SELECT sku, warehouse_id, DATE '1970-01-01' + CAST(floor(moved_epoch / 86400.0) AS INTEGER) AS receipt_date
  FROM (SELECT *, row_number() OVER (PARTITION BY sku, warehouse_id ORDER BY move_id DESC) AS rn
        FROM inventory_moves WHERE move_type = 'RECEIVE')
  WHERE rn = 1),
pl AS (
  SELECT DISTINCT lp.* FROM lot_placements lp
  JOIN p ON p.sku = lp.sku
  WHERE lp.location_type IN (3, 4) AND lp.expire_epoch > 1658934000
    AND lp.expire_epoch - 86400 * p.outbound_limit > 1658934000),
matched AS (
  SELECT pl.sku, pl.warehouse_id, pl.expire_epoch, m.quantity + m.allocated_qty AS units
  FROM pl
  JOIN wh ON wh.warehouse_id = pl.warehouse_id
  JOIN inbound i ON i.sku = pl.sku AND i.warehouse_id = pl.warehouse_id AND i.receipt_date < DATE '2022-07-23'
  JOIN inventory_moves m ON m.sku = pl.sku AND m.warehouse_id = pl.warehouse_id AND m.location_no = pl.location_no),
lots AS (
  SELECT sku, warehouse_id, expire_epoch, CAST(SUM(units) AS BIGINT) AS quantity
  FROM matched GROUP BY sku, warehouse_id, expire_epoch),
dated AS (
  SELECT l.*, p.shelf_life, p.outbound_limit, p.receiving_limit, i.receipt_date, wh.time_zone,
         l.expire_epoch - 86400 * p.outbound_limit AS ship_by
  FROM lots l JOIN p ON p.sku = l.sku JOIN wh ON wh.warehouse_id = l.warehouse_id
  JOIN inbound i ON i.sku = l.sku AND i.warehouse_id = l.warehouse_id)
SELECT sku, warehouse_id, expire_epoch, quantity,
       CAST(floor((ship_by - 1658934000) / 86400.0) AS BIGINT) AS days_left,
       CASE WHEN time_zone LIKE '+%' OR time_zone LIKE '-%'
            THEN DATE '1970-01-01' + CAST(floor((expire_epoch + (CASE WHEN time_zone LIKE '-%' THEN -1 ELSE 1 END)
                 * (CAST(substr(time_zone, 2, 2) AS INTEGER) * 3600 + CAST(substr(time_zone, 5, 2) AS INTEGER) * 60))
                 / 86400.0) AS INTEGER)
            ELSE CAST(timezone(time_zone, to_timestamp(expire_epoch)) AS DATE) END AS expiration_date,
       CASE WHEN time_zone LIKE '+%' OR time_zone LIKE '-%'
            THEN DATE '1970-01-01' + CAST(floor((ship_by - 86400 + (CASE WHEN time_zone LIKE '-%' THEN -1 ELSE 1 END)
                 * (CAST(substr(time_zone, 2, 2) AS INTEGER) * 3600 + CAST(substr(time_zone, 5, 2) AS INTEGER) * 60))
                 / 86400.0) AS INTEGER)
            ELSE CAST(timezone(time_zone, to_timestamp(ship_by - 86400)) AS DATE) END AS outbound_limit_date,
       shelf_life, outbound_limit, receiving_limit, receipt_date
FROM dated
