WITH recs AS (
  SELECT m.*, CAST(run_at AS DATE) AS day,
         (SELECT arg_max(floor_price, rule_id) FROM dated_price_rules r
           WHERE r.rule_type = 'floor' AND r.sku = m.sku AND floor_price IS NOT NULL
             AND coalesce(valid_from <= CAST(m.run_at AS DATE), true)
             AND coalesce(valid_to >= CAST(m.run_at AS DATE), true)) AS floor_price
  FROM published_markdowns m),
checked AS (SELECT *, coalesce(promo_price < floor_price, false) AS breach FROM recs)
SELECT org_id, day, COUNT(*) AS published, COUNT(*) FILTER (breach) AS breaches,
       COUNT(DISTINCT sku) FILTER (breach) AS skus, COUNT(*) FILTER (breach AND class <> 'change') AS unqueued,
       COUNT(*) FILTER (NOT breach AND class = 'change') AS needless,
       MAX(floor_price - promo_price) FILTER (breach) AS largest_gap
FROM checked GROUP BY org_id, day
