-- exact quartiles of price per brand, model and year
SELECT brand, model, year, count(*) AS n_listings, quantile_cont(priceUsd, 0.25) AS q1,
       quantile_cont(priceUsd, 0.5) AS median, quantile_cont(priceUsd, 0.75) AS q3
FROM car_listings GROUP BY brand, model, year
