-- every listing as year and price
SELECT seq, year, priceUsd FROM car_listings
