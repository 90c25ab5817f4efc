-- price level of current listings by the words of their descriptions, against like cars
WITH c AS (SELECT DISTINCT ON (id) * FROM car_listings ORDER BY id, seq DESC),
o AS (SELECT *, avg(ln(priceUsd)) OVER g AS usual, count(*) OVER g AS n FROM c
      WHERE priceUsd >= 100 AND priceUsd < 2147483647 WINDOW g AS (PARTITION BY brand, model, year)),
w AS (SELECT DISTINCT id, lower(unnest(regexp_extract_all("desc", '\p{L}+'))) AS word, ln(priceUsd) - usual AS above FROM o WHERE n > 1)
SELECT word, count(*) AS n_listings, 100 * exp(avg(above)) AS price_level FROM w GROUP BY word
