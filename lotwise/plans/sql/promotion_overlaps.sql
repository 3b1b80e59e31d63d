WITH live AS (SELECT * FROM promotions WHERE status <> 'cancelled')
SELECT a.price_id, a.promo_id AS promo_a, b.promo_id AS promo_b,
       greatest(a.start_epoch, b.start_epoch) AS overlap_start,
       CASE WHEN a.end_epoch IS NULL THEN b.end_epoch WHEN b.end_epoch IS NULL THEN a.end_epoch
            ELSE least(a.end_epoch, b.end_epoch) END AS overlap_end
FROM live a JOIN live b ON a.price_id = b.price_id AND a.promo_id < b.promo_id
WHERE greatest(a.start_epoch, b.start_epoch)
      < coalesce(CASE WHEN a.end_epoch IS NULL THEN b.end_epoch WHEN b.end_epoch IS NULL THEN a.end_epoch
                      ELSE least(a.end_epoch, b.end_epoch) END, 9223372036854775807)
