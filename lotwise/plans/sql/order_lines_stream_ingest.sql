SELECT line_id, order_id, line_no, sku, org_id, order_day, delivery_day, quantity, payment_mode,
       storage_type, department, placed_at, updated_at
FROM (SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY updated_at DESC) AS rn FROM order_lines)
WHERE rn = 1
