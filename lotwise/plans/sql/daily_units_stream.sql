WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY updated_at DESC) AS rn
                 FROM order_lines) WHERE rn = 1)
SELECT sku, org_id, order_day, CAST(SUM(quantity) AS BIGINT) AS units, COUNT(*) AS lines
FROM cur
WHERE payment_mode = 'F'
GROUP BY sku, org_id, order_day
