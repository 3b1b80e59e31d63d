SELECT sku, org_id, price_id, price, base_price, list_cost, avg_cost, price_code, updated_at, records
FROM (SELECT *, row_number() OVER (PARTITION BY sku, org_id ORDER BY updated_at DESC, price_id DESC) AS rn,
             count(*) OVER (PARTITION BY sku, org_id) AS records
      FROM prices)
WHERE rn = 1
