SELECT warehouse_id, sku, CAST(date_trunc('month', to_timestamp(moved_epoch)) AS DATE) AS month, COUNT(*) AS moves,
       CAST(-SUM(quantity) AS BIGINT) AS units_written_off,
       CAST(coalesce(-SUM(quantity) FILTER (lower(trim(reason)) = 'expired'), 0) AS BIGINT) AS units_expired
FROM disposal_moves GROUP BY 1, 2, 3
