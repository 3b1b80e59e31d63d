WITH days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2022-07-14', DATE '2022-07-28', INTERVAL 1 DAY) t(d)),
live AS (SELECT m.*, p.sku, p.org_id FROM promotions m JOIN prices p USING (price_id) WHERE m.status <> 'cancelled')
SELECT l.org_id, days.day, COUNT(*) AS promotions, COUNT(DISTINCT l.sku) AS skus, avg(l.discount_pct) AS mean_discount
FROM live l JOIN days
  ON l.start_epoch < (days.day - DATE '1970-01-01' + 1) * 86400
 AND (l.end_epoch IS NULL OR l.end_epoch > (days.day - DATE '1970-01-01') * 86400)
GROUP BY l.org_id, days.day
