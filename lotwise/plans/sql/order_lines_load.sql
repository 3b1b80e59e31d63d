SELECT *,
  CASE
    WHEN line_id IS NULL OR order_id IS NULL OR sku IS NULL OR order_day IS NULL OR quantity IS NULL
         OR payment_mode IS NULL OR updated_at IS NULL THEN 'null_field'
    WHEN quantity < 0 THEN 'negative_quantity'
    WHEN payment_mode NOT IN ('F', 'P', 'C', 'R') THEN 'bad_payment_mode'
    WHEN delivery_day IS NOT NULL AND delivery_day < order_day THEN 'delivery_before_order'
  END AS reject_reason
FROM order_lines
