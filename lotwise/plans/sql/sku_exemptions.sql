SELECT sku,
       CASE WHEN bool_or(valid_from IS NULL AND valid_to IS NULL) THEN 'permanent' ELSE 'seasonal' END AS kind
FROM price_rules
WHERE rule_type = 'exempt' AND sku IS NOT NULL
  AND (valid_from IS NULL OR valid_from <= DATE '2022-07-27')
  AND (valid_to IS NULL OR valid_to >= DATE '2022-07-27')
GROUP BY sku
