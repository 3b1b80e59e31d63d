WITH pos AS (
  WITH lots AS (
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
    FROM dated),
  catalog AS (
    WITH snaps AS (
      SELECT DISTINCT day, site_id, sku, available_qty FROM stock_snapshots WHERE day <= DATE '2022-07-27'),
    last AS (SELECT site_id, max(day) AS day FROM snaps GROUP BY site_id),
    stock AS (
      SELECT s.sku, s.site_id, s.available_qty FROM snaps s JOIN last l ON s.site_id = l.site_id AND s.day = l.day),
    p AS (
      SELECT * FROM products
      WHERE substr(category_code, 1, 2) = '13' AND storage_type = 'R'
        AND cuisine IN ('chinese', 'mainstream', 'japanese', 'korean')),
    base AS (
      SELECT st.sku, st.site_id, si.org_id, si.title AS site_title, st.available_qty, p.title, p.title_en,
             p.category_code, p.category_id, p.subcategory_code, p.buyer_id, p.buyer_name, p.storage_type,
             p.status, p.tier
      FROM stock st JOIN p ON p.sku = st.sku LEFT JOIN sites si ON si.site_id = st.site_id)
    SELECT b.sku, b.site_id, b.org_id,
           CAST(b.site_id AS VARCHAR) || ' - ' || b.site_title AS site_label,
           b.title, b.title_en, b.category_code, b.category_id,
           substr(b.category_code, 1, 2) || '-' || d.label_en AS department,
           substr(b.category_code, 1, 4) || '-' || c.label_en AS category,
           CASE WHEN b.subcategory_code IS NULL THEN '' ELSE b.subcategory_code || '-' || sc.label_en END AS subcategory,
           CAST(b.buyer_id AS VARCHAR) || ' - ' || b.buyer_name AS owner,
           b.storage_type, b.status, b.tier, pr.price_id, pr.price_code, pr.price,
           COALESCE(pr.base_price, pr.price) AS base_price, pr.list_cost, pr.avg_cost, b.available_qty
    FROM base b
    LEFT JOIN categories d ON d.code = substr(b.category_code, 1, 2)
    LEFT JOIN categories c ON c.code = substr(b.category_code, 1, 4)
    LEFT JOIN categories sc ON sc.code = b.subcategory_code
    LEFT JOIN prices pr ON pr.sku = b.sku AND pr.org_id = b.org_id),
  bookings AS (
    SELECT sku, org_id, order_day, CAST(SUM(quantity) AS BIGINT) AS booking
    FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY updated_at DESC) AS rn
                         FROM order_lines) WHERE rn = 1)
    WHERE payment_mode = 'F' AND storage_type = 'R' AND department = '13' AND order_day >= DATE '2022-07-26'
    GROUP BY sku, org_id, order_day),
  rates AS (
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
    GROUP BY r.sku, r.org_id),
  active AS (SELECT site_id AS warehouse_id, org_id FROM sites WHERE status = 'A' AND is_active = 1 AND org_id IS NOT NULL),
  placed AS (SELECT l.*, a.org_id FROM lots l LEFT JOIN active a ON a.warehouse_id = l.warehouse_id)
  SELECT p.sku, p.warehouse_id, p.expire_epoch, p.org_id, c.site_id AS catalog_site_id, c.price_id,
         b.order_day AS booking_day, p.quantity, COALESCE(b.booking, 0) AS booking, r.run_rate,
         c.available_qty, p.days_left, p.shelf_life, p.outbound_limit, c.base_price, c.list_cost, c.avg_cost
  FROM placed p
  LEFT JOIN catalog c ON c.sku = p.sku AND c.org_id = p.org_id
  LEFT JOIN bookings b ON b.sku = p.sku AND b.org_id = p.org_id
  LEFT JOIN rates r ON r.sku = p.sku AND r.org_id = p.org_id)
SELECT sku, warehouse_id, expire_epoch, org_id, catalog_site_id, price_id, booking_day, quantity, booking,
       CAST(CASE WHEN org_id IS NULL THEN quantity - booking
                 ELSE SUM(quantity - booking) OVER (
                   PARTITION BY warehouse_id, org_id, sku
                   ORDER BY expire_epoch NULLS FIRST, catalog_site_id NULLS FIRST, price_id NULLS FIRST,
                            booking_day NULLS FIRST
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS BIGINT) AS running_total
FROM pos
