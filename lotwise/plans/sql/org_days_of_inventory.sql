WITH act AS (
  SELECT site_id, org_id FROM sites WHERE status = 'A' AND is_active = 1 AND org_id IS NOT NULL),
snaps AS (
  SELECT DISTINCT s.day, s.site_id, s.sku, s.available_qty
  FROM stock_snapshots s JOIN act a ON s.site_id = a.site_id
  WHERE s.day <= DATE '2022-07-27'),
last AS (SELECT site_id, max(day) AS day FROM snaps GROUP BY site_id),
stock AS (
  SELECT a.org_id, s.sku, SUM(s.available_qty) AS stock
  FROM snaps s JOIN last l ON s.site_id = l.site_id AND s.day = l.day JOIN act a ON s.site_id = a.site_id
  GROUP BY a.org_id, s.sku),
cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY updated_at DESC) AS rn
                 FROM order_lines) WHERE rn = 1),
rate AS (
  SELECT sku, org_id, SUM(quantity) / 28.0 AS run_rate
  FROM cur
  WHERE payment_mode = 'F' AND order_day BETWEEN DATE '2022-06-29' AND DATE '2022-07-26'
  GROUP BY sku, org_id)
SELECT st.sku, st.org_id, CAST(st.stock AS BIGINT) AS stock, r.run_rate,
       CASE WHEN r.run_rate IS NULL OR r.run_rate = 0 THEN NULL ELSE st.stock / r.run_rate END AS doi
FROM stock st LEFT JOIN rate r ON st.sku = r.sku AND st.org_id = r.org_id
