WITH latest AS (SELECT site_id, MAX(day) AS day FROM stock_snapshots WHERE day <= DATE '2022-07-27' GROUP BY site_id),
snap AS (SELECT DISTINCT sku, site_id, day, available_qty FROM stock_snapshots JOIN latest USING (site_id, day)),
log AS (SELECT m.sku, m.warehouse_id AS site_id, coalesce(l.day, DATE '2022-07-27') AS day,
               CAST(SUM(quantity + allocated_qty) AS BIGINT) AS units
        FROM inventory_moves m LEFT JOIN latest l ON l.site_id = m.warehouse_id
        WHERE moved_epoch < epoch(coalesce(l.day, DATE '2022-07-27') + 1) GROUP BY 1, 2, 3)
SELECT sku, site_id, day, available_qty AS snapshot_units, units AS log_units,
       coalesce(units, 0) - coalesce(available_qty, 0) AS difference
FROM snap FULL JOIN log USING (sku, site_id, day)
