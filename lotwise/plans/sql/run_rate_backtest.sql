WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY updated_at DESC) AS rn FROM order_lines)
  WHERE rn = 1 AND payment_mode = 'F'),
daily AS (SELECT sku, org_id, order_day, sum(quantity) AS units FROM cur GROUP BY ALL),
cutoffs AS (SELECT unnest([DATE '2022-07-06', DATE '2022-07-13', DATE '2022-07-20']) AS cutoff),
rates AS (
  SELECT cutoff, sku, org_id,
         coalesce(avg(units) FILTER (order_day BETWEEN cutoff - 3 AND cutoff - 1), 0) AS recent,
         coalesce(sum(units) FILTER (order_day BETWEEN cutoff - 28 AND cutoff - 1), 0) / 28 AS four_weeks,
         sum(0.1 * 0.9 ** (cutoff - 1 - order_day) * units) FILTER (order_day < cutoff) AS smoothed,
         coalesce(sum(units) FILTER (order_day BETWEEN cutoff AND cutoff + 6), 0) AS sold,
         count(*) FILTER (order_day BETWEEN cutoff - 28 AND cutoff - 1) < 4 AS slow
  FROM daily, cutoffs GROUP BY ALL HAVING count(*) FILTER (order_day < cutoff) > 0),
errors AS (
  SELECT cutoff, 'recent' AS method, slow, 7 * recent - sold AS error FROM rates
  UNION ALL SELECT cutoff, 'four_weeks', slow, 7 * four_weeks - sold FROM rates
  UNION ALL SELECT cutoff, 'smoothed', slow, 7 * smoothed - sold FROM rates)
SELECT cutoff, method, slow, count(*) AS pairs, avg(abs(error)) AS mean_abs_error, avg(error) AS bias FROM errors GROUP BY ALL
