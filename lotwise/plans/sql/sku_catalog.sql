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
LEFT JOIN prices pr ON pr.sku = b.sku AND pr.org_id = b.org_id
