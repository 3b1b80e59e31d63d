SELECT price_id, price,
       CASE WHEN round_even((price - floor(price)) * 100, 0) / 100 = 0.09 THEN price - 0.10 ELSE price END
         AS ending_price
FROM prices
