WITH mapping AS (SELECT site_id AS warehouse_id, site_id, org_id FROM sites WHERE status = 'A' AND is_active = 1 AND org_id IS NOT NULL),
p AS (
  SELECT * FROM products WHERE check_shelf_life = 1 AND storage_class IN (1, 2, 3) AND category_id > 299),
placed AS (
  SELECT DISTINCT lp.* FROM lot_placements lp JOIN p ON p.sku = lp.sku JOIN sites s ON s.site_id = lp.warehouse_id AND s.is_active = 1
  WHERE lp.location_type IN (3, 4) AND lp.expire_epoch <> 0 AND lp.expire_epoch - 86400 * p.reminder_limit <= 1658934000
    AND lp.expire_epoch - 86400 * p.outbound_limit > 1658934000),
levels AS (
  SELECT sku, warehouse_id, location_no, sum(quantity + allocated_qty) AS on_hand FROM inventory_moves WHERE location_no IS NOT NULL GROUP BY ALL),
pool AS (
  SELECT warehouse_id, sku, expire_epoch, sum(on_hand) AS quantity FROM placed JOIN levels USING (sku, warehouse_id, location_no) GROUP BY ALL),
totals AS (SELECT warehouse_id, count(*) AS lots, sum(quantity) AS units FROM pool GROUP BY ALL)
SELECT warehouse_id, site_id, org_id, m.warehouse_id IS NOT NULL AS mapped, coalesce(lots, 0) AS lots, CAST(coalesce(units, 0) AS BIGINT) AS units
FROM mapping m FULL JOIN totals USING (warehouse_id)
