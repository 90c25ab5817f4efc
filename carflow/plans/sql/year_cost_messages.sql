-- every listing as a year -> price message
SELECT seq, year::VARCHAR AS key, priceUsd::VARCHAR AS value FROM car_listings
