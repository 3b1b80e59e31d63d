WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY updated_at DESC) AS rn
                 FROM order_lines) WHERE rn = 1),
w AS (SELECT * FROM cur WHERE payment_mode = 'F' AND order_day BETWEEN DATE '2022-07-23' AND DATE '2022-07-26')
SELECT sku, org_id,
       CAST(SUM(CASE WHEN order_day >= DATE '2022-07-25' THEN quantity END) AS BIGINT) AS units_2d,
       COUNT(DISTINCT CASE WHEN order_day >= DATE '2022-07-25' THEN order_day END) AS days_2d,
       CAST(SUM(quantity) AS BIGINT) AS units_4d, COUNT(DISTINCT order_day) AS days_4d
FROM w
GROUP BY sku, org_id
HAVING COUNT(CASE WHEN order_day >= DATE '2022-07-25' THEN 1 END) > 0
