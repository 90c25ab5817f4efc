-- encoding and decoding gives back every field
SELECT seq, id, addDate, brandId, brand, modelId, model, title, "desc", priceUsd, year, link, fuelId, fuel, gearBoxId, gearBox, driveId, drive, location, region, race, raceInt FROM car_listings
