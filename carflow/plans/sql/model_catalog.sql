-- brand and model codes with names as seen, with use counts and arrival range
SELECT brandId, brand, modelId, model, count(*) AS n_listings, min(seq) AS first_seq, max(seq) AS last_seq,
       min(year) AS min_year, max(year) AS max_year
FROM car_listings GROUP BY brandId, brand, modelId, model
