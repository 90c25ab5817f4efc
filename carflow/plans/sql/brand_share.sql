-- each brand's share of listings and of total price
WITH b AS (SELECT brand, count(*) AS n, sum(priceUsd) AS s FROM car_listings GROUP BY brand)
SELECT brand, n AS n_listings, s::DOUBLE AS total_cost, n / (SELECT sum(n) FROM b)::DOUBLE AS listing_share,
       s::DOUBLE / (SELECT sum(s) FROM b)::DOUBLE AS cost_share FROM b
