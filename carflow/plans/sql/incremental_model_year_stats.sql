-- brand/model/year statistics after merging every export file, with files per group
SELECT brand, model, year, count(*) AS n_listings, sum(priceUsd)::DOUBLE AS total_cost,
       min(priceUsd)::DOUBLE AS min_cost, max(priceUsd)::DOUBLE AS max_cost, count(DISTINCT source_file) AS n_files
FROM car_listings GROUP BY brand, model, year
