SELECT p.price_id, r.rule_id, p.sku, p.org_id, pr.category_id, p.price_code
FROM prices p
JOIN products pr ON pr.sku = p.sku
JOIN price_rules r ON r.rule_type = 'restrict' AND r.category_id = pr.category_id
                   AND r.price_code = p.price_code
