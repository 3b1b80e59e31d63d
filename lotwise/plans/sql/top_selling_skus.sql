WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY updated_at DESC) AS rn
                 FROM order_lines) WHERE rn = 1),
units AS (
  SELECT org_id, sku, CAST(SUM(quantity) AS BIGINT) AS units
  FROM cur
  WHERE payment_mode = 'F' AND org_id IS NOT NULL AND order_day BETWEEN DATE '2022-07-20' AND DATE '2022-07-26'
  GROUP BY org_id, sku)
SELECT org_id, CAST(rank AS INTEGER) AS rank, sku, units
FROM (SELECT *, row_number() OVER (PARTITION BY org_id ORDER BY units DESC, sku ASC) AS rank FROM units)
WHERE rank <= 10
