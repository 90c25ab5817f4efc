-- rows and distinct ids per brand and year
SELECT brand, year, count(*) AS n_listings, count(DISTINCT id) AS n_ids FROM car_listings GROUP BY brand, year
