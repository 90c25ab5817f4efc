-- final content of the year cost log fed continuously
SELECT seq, year::VARCHAR AS key, priceUsd::VARCHAR AS value FROM car_listings
