-- listings, average price and mileage per fuel and gearbox
SELECT fuel, gearBox, count(*) AS n_listings, sum(priceUsd)::DOUBLE / count(*) AS avg_price,
       avg(raceInt) AS avg_mileage
FROM car_listings GROUP BY fuel, gearBox
