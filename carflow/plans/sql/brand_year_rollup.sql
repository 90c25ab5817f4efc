-- counts and totals per brand and year, per brand and overall
SELECT CASE grouping(brand, year) WHEN 0 THEN 'brand_year' WHEN 1 THEN 'brand' ELSE 'all' END AS level,
       brand, year, count(*) AS n_listings, sum(priceUsd)::DOUBLE AS total_cost
FROM car_listings GROUP BY ROLLUP (brand, year)
