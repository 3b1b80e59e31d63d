WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY updated_at DESC) AS rn
                 FROM order_lines) WHERE rn = 1)
SELECT sku, org_id, CAST(SUM(quantity) AS BIGINT) AS units_28d, COUNT(DISTINCT order_day) AS selling_days,
       SUM(quantity) / 28.0 AS run_rate
FROM cur
WHERE payment_mode = 'F' AND order_day BETWEEN DATE '2022-06-29' AND DATE '2022-07-26'
GROUP BY sku, org_id
