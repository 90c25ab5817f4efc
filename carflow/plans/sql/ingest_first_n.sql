-- the first 20 listings by seq as messages
SELECT seq, id AS key, json_object('id', "id", 'addDate', "addDate", 'brandId', "brandId", 'brand', "brand", 'modelId', "modelId", 'model', "model", 'title', "title", 'desc', "desc", 'priceUsd', "priceUsd", 'year', "year", 'link', "link", 'fuelId', "fuelId", 'fuel', "fuel", 'gearBoxId', "gearBoxId", 'gearBox', "gearBox", 'driveId', "driveId", 'drive', "drive", 'location', "location", 'region', "region", 'race', "race", 'raceInt', "raceInt")::VARCHAR AS value FROM car_listings ORDER BY seq LIMIT 20
