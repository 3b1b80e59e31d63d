WITH instants AS (
  SELECT sku, org_id, recorded_at, max(abs(available)) = 0 AS out FROM availability_log WHERE available IS NOT NULL GROUP BY ALL),
marked AS (
  SELECT *, coalesce(lag(out) OVER w, false) AS was_out,
         min(CASE WHEN NOT out THEN recorded_at END) OVER (w ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS back_at
  FROM instants WINDOW w AS (PARTITION BY sku, org_id ORDER BY recorded_at)),
outages AS (SELECT sku, org_id, recorded_at AS out_at, back_at FROM marked WHERE out AND NOT was_out),
cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY updated_at DESC) AS rn FROM order_lines)
  WHERE rn = 1 AND payment_mode = 'F'),
sums AS (
  SELECT o.sku, o.org_id, out_at, back_at,
         CAST(coalesce(sum(quantity) FILTER (placed_at >= out_at - INTERVAL 24 HOUR AND placed_at < out_at), 0) AS BIGINT) AS units_before,
         CAST(coalesce(sum(quantity) FILTER (placed_at >= out_at AND (back_at IS NULL OR placed_at < back_at)), 0) AS BIGINT) AS units_during
  FROM outages o LEFT JOIN cur ON cur.sku = o.sku AND cur.org_id = o.org_id GROUP BY ALL)
SELECT *, CASE WHEN back_at IS NOT NULL
               THEN greatest(units_before * (epoch(back_at) - epoch(out_at)) / 3600 / 24 - units_during, 0) END AS lost_units
FROM sums
