WITH s AS (SELECT DISTINCT sku, site_id, day, available_qty FROM stock_snapshots)
SELECT sku, site_id, day, available_qty,
       lag(day) OVER w AS previous_day,
       available_qty - lag(available_qty) OVER w AS change,
       CAST(day - lag(day) OVER w AS INTEGER) AS gap_days
FROM s
WINDOW w AS (PARTITION BY sku, site_id ORDER BY day)
