WITH orgs AS (SELECT DISTINCT org_id, org_time_zone AS time_zone FROM sites WHERE org_id IS NOT NULL),
snapshots AS (
  SELECT sku, org_id, available,
         (CASE WHEN time_zone LIKE '+%' OR time_zone LIKE '-%'
               THEN DATE '1970-01-01' + CAST(floor((epoch(recorded_at) + (CASE WHEN time_zone LIKE '-%' THEN -1 ELSE 1 END)
                    * (CAST(substr(time_zone, 2, 2) AS INTEGER) * 3600 + CAST(substr(time_zone, 5, 2) AS INTEGER) * 60)) / 86400.0) AS INTEGER)
               ELSE CAST(timezone(time_zone, recorded_at) AS DATE) END) + 1 AS day
  FROM availability_log JOIN orgs USING (org_id)
  WHERE CAST(recorded_at AS DATE) > DATE '2022-05-15' AND available IS NOT NULL),
days AS (SELECT sku, org_id, day, max(abs(available)) = 0 AS out FROM snapshots WHERE day < DATE '2022-07-27' GROUP BY ALL),
cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY updated_at DESC) AS rn FROM order_lines)
  WHERE rn = 1 AND payment_mode = 'F'),
daily AS (SELECT sku, org_id, order_day AS day, sum(quantity) AS units FROM cur GROUP BY ALL),
sums AS (
  SELECT sku, org_id, count(*) FILTER (out) AS days_out, CAST(coalesce(sum(units) FILTER (out), 0) AS BIGINT) AS units_out,
         count(*) FILTER (NOT out) AS days_in, CAST(coalesce(sum(units) FILTER (NOT out), 0) AS BIGINT) AS units_in
  FROM days LEFT JOIN daily USING (sku, org_id, day) GROUP BY ALL)
SELECT *, CASE WHEN days_in > 0 THEN greatest((units_in * days_out - units_out * days_in) / days_in, 0) END AS lost_units
FROM sums WHERE days_out > 0
