WITH feed AS (SELECT DISTINCT line_id, order_day, quantity, payment_mode, updated_at FROM order_lines),
final AS (SELECT order_day, SUM(quantity) AS units FROM (
            SELECT * FROM feed QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY updated_at DESC) = 1)
          WHERE payment_mode = 'F' GROUP BY order_day),
instants AS (SELECT order_day, CAST(lag_days AS INTEGER) AS lag_days, order_day + CAST(lag_days AS INTEGER) + 1 AS instant
             FROM final, range(15) r(lag_days) WHERE order_day + CAST(lag_days AS INTEGER) < DATE '2022-07-27'),
known AS (SELECT i.instant, v.order_day, SUM(v.quantity) AS units
          FROM (SELECT DISTINCT instant FROM instants) i, LATERAL (
            SELECT line_id, arg_max(order_day, updated_at) AS order_day, arg_max(quantity, updated_at) AS quantity,
                   arg_max(payment_mode, updated_at) AS payment_mode
            FROM feed WHERE updated_at < CAST(i.instant AS TIMESTAMPTZ) GROUP BY line_id) v
          WHERE v.payment_mode = 'F' GROUP BY i.instant, v.order_day)
SELECT i.order_day, i.lag_days, CAST(coalesce(k.units, 0) AS BIGINT) AS units_known,
       CAST(f.units AS BIGINT) AS units_final, coalesce(k.units, 0) / nullif(f.units, 0) AS share
FROM instants i JOIN final f USING (order_day) LEFT JOIN known k ON k.order_day = i.order_day AND k.instant = i.instant
