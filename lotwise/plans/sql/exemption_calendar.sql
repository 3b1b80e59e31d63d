SELECT r.sku, CAST(d.day AS DATE) AS day, COUNT(*) AS windows,
       CASE WHEN COUNT(*) = COUNT(valid_to) THEN MAX(valid_to) END AS until
FROM price_rules r
JOIN (SELECT unnest(generate_series(DATE '2022-05-28', DATE '2022-10-25', INTERVAL 1 DAY)) AS day) d
  ON coalesce(valid_from <= d.day, true) AND coalesce(valid_to >= d.day, true)
WHERE rule_type = 'exempt' AND sku IS NOT NULL AND (valid_from IS NOT NULL OR valid_to IS NOT NULL)
GROUP BY r.sku, d.day
