WITH levels AS (
  SELECT sku, warehouse_id, location_no, SUM(quantity + allocated_qty) AS on_hand
  FROM inventory_moves WHERE location_no IS NOT NULL
  GROUP BY sku, warehouse_id, location_no),
placed AS (
  SELECT DISTINCT * FROM lot_placements
  WHERE expire_epoch > 1658934000 AND location_type IN (3, 4)),
dated AS (
  SELECT p.warehouse_id, p.sku, p.expire_epoch, COALESCE(l.on_hand, 0) AS units,
         CASE WHEN s.time_zone LIKE '+%' OR s.time_zone LIKE '-%'
              THEN DATE '1970-01-01' + CAST(floor((p.expire_epoch + (CASE WHEN s.time_zone LIKE '-%' THEN -1 ELSE 1 END)
                   * (CAST(substr(s.time_zone, 2, 2) AS INTEGER) * 3600 + CAST(substr(s.time_zone, 5, 2) AS INTEGER) * 60))
                   / 86400.0) AS INTEGER)
              ELSE CAST(timezone(s.time_zone, to_timestamp(p.expire_epoch)) AS DATE) END AS expiry_day
  FROM placed p
  JOIN sites s ON s.site_id = p.warehouse_id
  LEFT JOIN levels l ON l.sku = p.sku AND l.warehouse_id = p.warehouse_id AND l.location_no = p.location_no)
SELECT warehouse_id, expiry_day,
       COUNT(DISTINCT CAST(sku AS VARCHAR) || ':' || CAST(expire_epoch AS VARCHAR)) AS lots,
       CAST(SUM(units) AS BIGINT) AS units
FROM dated
WHERE expiry_day BETWEEN DATE '2022-07-27' AND DATE '2022-08-09'
GROUP BY warehouse_id, expiry_day
