WITH recs AS (
  SELECT m.rec_id, CAST(run_at AS DATE) AS day, m.org_id, m.sku,
         EXISTS (SELECT 1 FROM price_rules r WHERE r.rule_type = 'exempt' AND r.sku = m.sku
                 AND coalesce(valid_from <= CAST(m.run_at AS DATE), true)
                 AND coalesce(valid_to >= CAST(m.run_at AS DATE), true)) AS exempt,
         EXISTS (SELECT 1 FROM dated_price_rules r JOIN products p ON p.category_id = r.category_id
                 WHERE r.rule_type = 'restrict' AND p.sku = m.sku AND r.price_code = m.price_code
                 AND coalesce(valid_from <= CAST(m.run_at AS DATE), true)
                 AND coalesce(valid_to >= CAST(m.run_at AS DATE), true)) AS restricted
  FROM published_markdowns m)
SELECT * FROM recs WHERE exempt OR restricted
