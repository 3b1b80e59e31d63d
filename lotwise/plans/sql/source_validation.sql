SELECT 'lots_unknown_sku' AS check_name, 'lot_placements' AS table_name,
       (SELECT COUNT(*) FROM lot_placements l WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.sku = l.sku)) AS violations
UNION ALL SELECT 'lots_unknown_warehouse', 'lot_placements',
       (SELECT COUNT(*) FROM lot_placements l WHERE NOT EXISTS (SELECT 1 FROM sites s WHERE s.site_id = l.warehouse_id))
UNION ALL SELECT 'lots_no_expiry', 'lot_placements',
       (SELECT COUNT(*) FROM lot_placements WHERE expire_epoch IS NULL OR expire_epoch = 0)
UNION ALL SELECT 'moves_no_location', 'inventory_moves',
       (SELECT COUNT(*) FROM inventory_moves WHERE location_no IS NULL)
UNION ALL SELECT 'snapshot_repeats', 'stock_snapshots',
       (SELECT COUNT(*) FROM stock_snapshots) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM stock_snapshots))
UNION ALL SELECT 'prices_no_base', 'prices', (SELECT COUNT(*) FROM prices WHERE base_price IS NULL)
UNION ALL SELECT 'promotions_unknown_price', 'promotions',
       (SELECT COUNT(*) FROM promotions m WHERE NOT EXISTS (SELECT 1 FROM prices p WHERE p.price_id = m.price_id))
UNION ALL SELECT 'promotions_bad_discount', 'promotions',
       (SELECT COUNT(*) FROM promotions WHERE discount_pct IS NULL OR discount_pct <= 0 OR discount_pct >= 100
                                           OR discount_pct % 5 <> 0)
UNION ALL SELECT 'orders_unknown_sku', 'order_lines',
       (SELECT COUNT(*) FROM order_lines o WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.sku = o.sku))
UNION ALL SELECT 'orders_null_org', 'order_lines', (SELECT COUNT(*) FROM order_lines WHERE org_id IS NULL)
