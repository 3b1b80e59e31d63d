WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY updated_at DESC) AS rn
                 FROM order_lines) WHERE rn = 1),
sales AS (
  SELECT sku, org_id, order_day, CAST(SUM(quantity) AS BIGINT) AS units
  FROM cur
  WHERE payment_mode = 'F' AND storage_type = 'R' AND department = '13'
    AND order_day BETWEEN DATE '2022-07-24' AND DATE '2022-07-26'
  GROUP BY sku, org_id, order_day),
orgs AS (SELECT DISTINCT org_id, org_time_zone AS time_zone FROM sites WHERE org_id IS NOT NULL),
cal AS (
  SELECT a.sku, a.org_id, a.available,
         (CASE WHEN o.time_zone LIKE '+%' OR o.time_zone LIKE '-%'
          THEN DATE '1970-01-01' + CAST(floor((epoch(a.recorded_at) + (CASE WHEN o.time_zone LIKE '-%' THEN -1 ELSE 1 END)
               * (CAST(substr(o.time_zone, 2, 2) AS INTEGER) * 3600 + CAST(substr(o.time_zone, 5, 2) AS INTEGER) * 60))
               / 86400.0) AS INTEGER)
          ELSE CAST(timezone(o.time_zone, a.recorded_at) AS DATE) END) + 1 AS day
  FROM availability_log a JOIN orgs o USING (org_id)
  WHERE DATE '1970-01-01' + CAST(floor(epoch(a.recorded_at) / 86400.0) AS INTEGER) > DATE '2022-05-15'),
rated AS (
  SELECT s.sku, s.org_id, s.units, c.available
  FROM sales s LEFT JOIN cal c ON c.sku = s.sku AND c.org_id = s.org_id AND c.day = s.order_day),
active AS (SELECT site_id AS warehouse_id, org_id FROM sites WHERE status = 'A' AND is_active = 1 AND org_id IS NOT NULL),
p AS (
  SELECT * FROM products
  WHERE check_shelf_life = 1 AND storage_class = 2 AND category_id BETWEEN 1300 AND 1399),
inbound AS (
  SELECT sku, warehouse_id, DATE '1970-01-01' + CAST(floor(moved_epoch / 86400.0) AS INTEGER) AS receipt_date
  FROM (SELECT *, row_number() OVER (PARTITION BY sku, warehouse_id ORDER BY move_id DESC) AS rn
        FROM inventory_moves WHERE move_type = 'RECEIVE')
  WHERE rn = 1),
lots AS (
  SELECT DISTINCT lp.sku, lp.warehouse_id
  FROM lot_placements lp
  JOIN p ON p.sku = lp.sku
  JOIN sites si ON si.site_id = lp.warehouse_id
  JOIN inbound i ON i.sku = lp.sku AND i.warehouse_id = lp.warehouse_id AND i.receipt_date < DATE '2022-07-23'
  JOIN inventory_moves m ON m.sku = lp.sku AND m.warehouse_id = lp.warehouse_id AND m.location_no = lp.location_no
  WHERE lp.location_type IN (3, 4) AND lp.expire_epoch > 1658934000
    AND lp.expire_epoch - 86400 * p.outbound_limit > 1658934000),
lot_orgs AS (SELECT DISTINCT l.sku, a.org_id FROM lots l JOIN active a ON a.warehouse_id = l.warehouse_id),
snaps AS (
  SELECT DISTINCT day, site_id, sku, available_qty FROM stock_snapshots WHERE day <= DATE '2022-07-27'),
last AS (SELECT site_id, max(day) AS day FROM snaps GROUP BY site_id),
stocked AS (
  SELECT DISTINCT s.sku, si.org_id
  FROM snaps s JOIN last l ON s.site_id = l.site_id AND s.day = l.day
  JOIN products pr ON pr.sku = s.sku
  JOIN sites si ON si.site_id = s.site_id
  WHERE substr(pr.category_code, 1, 2) = '13' AND pr.storage_type = 'R'
    AND pr.cuisine IN ('chinese', 'mainstream', 'japanese', 'korean')
    AND s.available_qty > 0 AND si.org_id IS NOT NULL)
SELECT r.sku, r.org_id, AVG(r.units) AS run_rate, COUNT(*) AS rows_used
FROM rated r
JOIN lot_orgs lo ON lo.sku = r.sku AND lo.org_id = r.org_id
JOIN stocked st ON st.sku = r.sku AND st.org_id = r.org_id
WHERE r.available IS NULL OR r.available <> 0
GROUP BY r.sku, r.org_id
