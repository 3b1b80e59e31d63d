WITH runs AS (
  SELECT warehouse_id, sku, run_at, max(discount) AS last_discount FROM published_markdowns GROUP BY ALL),
thrown AS (
  SELECT *, to_timestamp(moved_epoch) AS moved_at FROM disposal_moves
  WHERE lower(trim(reason)) = 'expired' AND quantity < 0 AND moved_epoch >= (SELECT epoch(min(run_at)) FROM published_markdowns))
SELECT move_id, t.warehouse_id, t.sku, CAST(moved_at AS DATE) AS day, -quantity AS units, run_at AS last_run_at, last_discount,
       CAST(moved_at AS DATE) - CAST(run_at AS DATE) AS days_since
FROM thrown t ASOF LEFT JOIN runs r ON r.warehouse_id = t.warehouse_id AND r.sku = t.sku AND r.run_at <= t.moved_at
