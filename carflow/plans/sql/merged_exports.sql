-- both exports in the listing schema, the second's missing raceInt as null
SELECT 'car_listings' AS source, seq, id, addDate, brandId, brand, modelId, model, title, "desc", priceUsd, year, link, fuelId, fuel, gearBoxId, gearBox, driveId, drive, location, region, race, raceInt FROM car_listings
UNION ALL
SELECT 'listings_export_b', NULL::BIGINT, id, addDate, brandId, brand, modelId, model, title, "desc", priceUsd, year, link, fuelId, fuel, gearBoxId, gearBox, driveId, drive, location, region, race, NULL::INTEGER AS raceInt FROM listings_export_b
