-- second-export records with null required fields, named in schema order
SELECT id, null_fields FROM (
  SELECT id, list_filter([CASE WHEN "id" IS NULL THEN 'id' END, CASE WHEN "addDate" IS NULL THEN 'addDate' END, CASE WHEN "brandId" IS NULL THEN 'brandId' END, CASE WHEN "brand" IS NULL THEN 'brand' END, CASE WHEN "modelId" IS NULL THEN 'modelId' END, CASE WHEN "model" IS NULL THEN 'model' END, CASE WHEN "title" IS NULL THEN 'title' END, CASE WHEN "priceUsd" IS NULL THEN 'priceUsd' END, CASE WHEN "year" IS NULL THEN 'year' END, CASE WHEN "link" IS NULL THEN 'link' END, CASE WHEN "fuelId" IS NULL THEN 'fuelId' END, CASE WHEN "fuel" IS NULL THEN 'fuel' END, CASE WHEN "location" IS NULL THEN 'location' END, CASE WHEN "region" IS NULL THEN 'region' END], lambda x: x IS NOT NULL) AS null_fields FROM listings_export_b)
WHERE len(null_fields) > 0
