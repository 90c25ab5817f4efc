-- percent rank of each listing's price in its brand, model and year group
SELECT seq, count(*) OVER (PARTITION BY brand, model, year) AS n_in_group,
       coalesce(percent_rank() OVER (PARTITION BY brand, model, year ORDER BY priceUsd), 0) AS pct_rank
FROM car_listings
