SELECT site_id AS warehouse_id, site_id, org_id,
       CAST(site_id AS VARCHAR) || ' - ' || title AS site_label, time_zone, org_time_zone
FROM sites
WHERE status = 'A' AND is_active = 1 AND org_id IS NOT NULL
