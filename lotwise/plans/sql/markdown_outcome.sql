WITH sales AS (SELECT * FROM (SELECT DISTINCT * FROM order_lines)
               QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY updated_at DESC) = 1),
recs AS (SELECT *, CAST(run_at AS DATE) AS d FROM published_markdowns),
sold AS (SELECT r.rec_id, SUM(s.quantity) AS units
         FROM recs r JOIN sales s ON s.sku = r.sku AND s.org_id = r.org_id AND s.payment_mode = 'F'
          AND s.order_day > r.d AND s.order_day <= r.d + r.days_to_ship AND s.order_day < DATE '2022-07-27'
         GROUP BY r.rec_id),
seen AS (SELECT *, greatest(least(d + days_to_ship, DATE '2022-07-26') - d, 0) AS days_observed FROM recs)
SELECT rec_id, run_at, org_id, sku, qty_to_clear, recent_discount, discount, sell_through, days_observed,
       CAST(coalesce(units, 0) AS BIGINT) AS units_sold,
       CASE WHEN days_observed > 0 AND qty_to_clear > 0 THEN coalesce(units, 0) / qty_to_clear END AS realised,
       d + days_to_ship <= DATE '2022-07-26' AS complete
FROM seen LEFT JOIN sold USING (rec_id)
