SELECT price_id, sku, org_id, base_price, cost,
       round_even((1 - cost / nullif(base_price, 0)) * 100, 0) / 100 * 100 AS gm
FROM (SELECT price_id, sku, org_id, coalesce(base_price, price) AS base_price,
             CASE WHEN avg_cost > list_cost THEN avg_cost ELSE list_cost END AS cost
      FROM prices)
