WITH orgs AS (SELECT DISTINCT org_id, org_time_zone AS time_zone FROM sites WHERE org_id IS NOT NULL),
cal AS (
  SELECT a.sku, a.org_id, a.recorded_at, a.available, o.time_zone,
         (CASE WHEN o.time_zone LIKE '+%' OR o.time_zone LIKE '-%'
       THEN DATE '1970-01-01' + CAST(floor((epoch(a.recorded_at) + (CASE WHEN o.time_zone LIKE '-%' THEN -1 ELSE 1 END)
            * (CAST(substr(o.time_zone, 2, 2) AS INTEGER) * 3600 + CAST(substr(o.time_zone, 5, 2) AS INTEGER) * 60))
            / 86400.0) AS INTEGER)
       ELSE CAST(timezone(o.time_zone, a.recorded_at) AS DATE) END) + 1 AS day
  FROM availability_log a JOIN orgs o USING (org_id)
  WHERE DATE '1970-01-01' + CAST(floor(epoch(a.recorded_at) / 86400.0) AS INTEGER) > DATE '2022-05-15')
SELECT sku, org_id, recorded_at, available, time_zone, day FROM cal
