WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY updated_at DESC) AS rn FROM order_lines)
  WHERE rn = 1 AND payment_mode = 'F'),
price AS (
  SELECT sku, org_id, coalesce(base_price, price) AS p
  FROM (SELECT *, row_number() OVER (PARTITION BY sku, org_id ORDER BY updated_at DESC, price_id DESC) AS rn FROM prices)
  WHERE rn = 1),
promo AS (
  SELECT sku, org_id, start_epoch, end_epoch, discount_pct FROM promotions JOIN prices USING (price_id) WHERE status <> 'cancelled'),
discount AS (
  SELECT line_id, discount_pct
  FROM (SELECT line_id, discount_pct, row_number() OVER (PARTITION BY line_id ORDER BY start_epoch DESC, discount_pct DESC NULLS LAST) AS rn
        FROM cur JOIN promo ON promo.sku = cur.sku AND promo.org_id = cur.org_id AND start_epoch <= epoch(placed_at)
          AND (end_epoch IS NULL OR end_epoch > epoch(placed_at)))
  WHERE rn = 1),
cost AS (
  SELECT sku, org_id, day, avg(avg_cost) AS c
  FROM (SELECT DISTINCT sku, site_id, day, avg_cost FROM stock_snapshots WHERE avg_cost IS NOT NULL)
  JOIN sites USING (site_id) WHERE status = 'A' AND is_active = 1 AND org_id IS NOT NULL GROUP BY ALL),
valued AS (
  SELECT cur.sku, cur.org_id, quantity AS q, p, coalesce(discount_pct, 0) AS d, c
  FROM cur LEFT JOIN price ON price.sku = cur.sku AND price.org_id = cur.org_id
  LEFT JOIN discount USING (line_id)
  ASOF LEFT JOIN cost ON cost.sku = cur.sku AND cost.org_id = cur.org_id AND cost.day <= cur.order_day),
sums AS (
  SELECT sku, org_id, CAST(sum(q) AS BIGINT) AS units,
         CAST(coalesce(sum(q) FILTER (p IS NOT NULL AND c IS NOT NULL), 0) AS BIGINT) AS valued_units,
         coalesce(sum(q * p * (100 - d) / 100) FILTER (p IS NOT NULL AND c IS NOT NULL), 0) AS revenue,
         coalesce(sum(q * p * d / 100) FILTER (p IS NOT NULL AND c IS NOT NULL), 0) AS markdown,
         coalesce(sum(q * c) FILTER (p IS NOT NULL AND c IS NOT NULL), 0) AS cost
  FROM valued GROUP BY sku, org_id)
SELECT *, CASE WHEN revenue <> 0 THEN 1 - cost / revenue END AS margin FROM sums
