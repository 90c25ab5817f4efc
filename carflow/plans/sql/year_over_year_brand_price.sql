-- each brand's average price per year against its previous listed year
WITH g AS (SELECT brand, year, sum(priceUsd)::DOUBLE / count(*) AS avg_price FROM car_listings GROUP BY brand, year)
SELECT brand, year, avg_price, lag(year) OVER w AS prev_year, lag(avg_price) OVER w AS prev_avg_price,
       avg_price - lag(avg_price) OVER w AS change
FROM g WINDOW w AS (PARTITION BY brand ORDER BY year)
