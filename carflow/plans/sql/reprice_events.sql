-- re-sends of an id whose price differs from the previous row of the id
WITH p AS (SELECT id, seq, lag(seq) OVER w AS prev_seq, lag(priceUsd) OVER w AS old_price, priceUsd AS new_price
           FROM car_listings WINDOW w AS (PARTITION BY id ORDER BY seq))
SELECT id, seq, prev_seq, old_price, new_price, new_price::BIGINT - old_price::BIGINT AS change,
       CASE WHEN old_price <> 0 THEN (new_price::BIGINT - old_price::BIGINT)::DOUBLE / old_price END AS change_pct
FROM p WHERE prev_seq IS NOT NULL AND new_price <> old_price
