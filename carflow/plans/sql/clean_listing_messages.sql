-- good listing messages decoded into typed listings
WITH r AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM listing_topic),
t AS (SELECT *, CASE WHEN value IS NOT NULL THEN TRY(decode(value)) END AS txt FROM r),
j0 AS (SELECT *, CASE WHEN coalesce(json_valid(txt), false) THEN txt ELSE 'null' END AS vtxt FROM t),
j1 AS (SELECT *, value IS NOT NULL AND txt IS NOT NULL AND json_type(vtxt) = 'OBJECT' AS is_obj FROM j0),
j AS (SELECT * REPLACE (CASE WHEN is_obj THEN txt ELSE '{}' END AS txt), txt AS raw_txt FROM j1),
k AS (SELECT *, CASE WHEN is_obj THEN CASE WHEN json_type(txt, '$."id"') IS NULL THEN 'id' WHEN json_type(txt, '$."addDate"') IS NULL THEN 'addDate' WHEN json_type(txt, '$."brandId"') IS NULL THEN 'brandId' WHEN json_type(txt, '$."brand"') IS NULL THEN 'brand' WHEN json_type(txt, '$."modelId"') IS NULL THEN 'modelId' WHEN json_type(txt, '$."model"') IS NULL THEN 'model' WHEN json_type(txt, '$."title"') IS NULL THEN 'title' WHEN json_type(txt, '$."desc"') IS NULL THEN 'desc' WHEN json_type(txt, '$."priceUsd"') IS NULL THEN 'priceUsd' WHEN json_type(txt, '$."year"') IS NULL THEN 'year' WHEN json_type(txt, '$."link"') IS NULL THEN 'link' WHEN json_type(txt, '$."fuelId"') IS NULL THEN 'fuelId' WHEN json_type(txt, '$."fuel"') IS NULL THEN 'fuel' WHEN json_type(txt, '$."gearBoxId"') IS NULL THEN 'gearBoxId' WHEN json_type(txt, '$."gearBox"') IS NULL THEN 'gearBox' WHEN json_type(txt, '$."driveId"') IS NULL THEN 'driveId' WHEN json_type(txt, '$."drive"') IS NULL THEN 'drive' WHEN json_type(txt, '$."location"') IS NULL THEN 'location' WHEN json_type(txt, '$."region"') IS NULL THEN 'region' WHEN json_type(txt, '$."race"') IS NULL THEN 'race' WHEN json_type(txt, '$."raceInt"') IS NULL THEN 'raceInt' END END AS f_missing,
                CASE WHEN is_obj THEN CASE WHEN json_type(txt, '$."id"') = 'NULL' THEN 'id' WHEN json_type(txt, '$."addDate"') = 'NULL' THEN 'addDate' WHEN json_type(txt, '$."brandId"') = 'NULL' THEN 'brandId' WHEN json_type(txt, '$."brand"') = 'NULL' THEN 'brand' WHEN json_type(txt, '$."modelId"') = 'NULL' THEN 'modelId' WHEN json_type(txt, '$."model"') = 'NULL' THEN 'model' WHEN json_type(txt, '$."title"') = 'NULL' THEN 'title' WHEN json_type(txt, '$."priceUsd"') = 'NULL' THEN 'priceUsd' WHEN json_type(txt, '$."year"') = 'NULL' THEN 'year' WHEN json_type(txt, '$."link"') = 'NULL' THEN 'link' WHEN json_type(txt, '$."fuelId"') = 'NULL' THEN 'fuelId' WHEN json_type(txt, '$."fuel"') = 'NULL' THEN 'fuel' WHEN json_type(txt, '$."location"') = 'NULL' THEN 'location' WHEN json_type(txt, '$."region"') = 'NULL' THEN 'region' END END AS f_null,
                CASE WHEN is_obj THEN CASE WHEN json_type(txt, '$."id"') NOT IN ('NULL', 'VARCHAR') THEN 'id' WHEN json_type(txt, '$."addDate"') NOT IN ('NULL', 'VARCHAR') THEN 'addDate' WHEN json_type(txt, '$."brandId"') NOT IN ('NULL', 'BIGINT', 'UBIGINT') OR (json_type(txt, '$."brandId"') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(txt, '$."brandId"') AS INTEGER) IS NULL) THEN 'brandId' WHEN json_type(txt, '$."brand"') NOT IN ('NULL', 'VARCHAR') THEN 'brand' WHEN json_type(txt, '$."modelId"') NOT IN ('NULL', 'BIGINT', 'UBIGINT') OR (json_type(txt, '$."modelId"') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(txt, '$."modelId"') AS INTEGER) IS NULL) THEN 'modelId' WHEN json_type(txt, '$."model"') NOT IN ('NULL', 'VARCHAR') THEN 'model' WHEN json_type(txt, '$."title"') NOT IN ('NULL', 'VARCHAR') THEN 'title' WHEN json_type(txt, '$."desc"') NOT IN ('NULL', 'VARCHAR') THEN 'desc' WHEN json_type(txt, '$."priceUsd"') NOT IN ('NULL', 'BIGINT', 'UBIGINT') OR (json_type(txt, '$."priceUsd"') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(txt, '$."priceUsd"') AS INTEGER) IS NULL) THEN 'priceUsd' WHEN json_type(txt, '$."year"') NOT IN ('NULL', 'BIGINT', 'UBIGINT') OR (json_type(txt, '$."year"') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(txt, '$."year"') AS INTEGER) IS NULL) THEN 'year' WHEN json_type(txt, '$."link"') NOT IN ('NULL', 'VARCHAR') THEN 'link' WHEN json_type(txt, '$."fuelId"') NOT IN ('NULL', 'BIGINT', 'UBIGINT') OR (json_type(txt, '$."fuelId"') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(txt, '$."fuelId"') AS INTEGER) IS NULL) THEN 'fuelId' WHEN json_type(txt, '$."fuel"') NOT IN ('NULL', 'VARCHAR') THEN 'fuel' WHEN json_type(txt, '$."gearBoxId"') NOT IN ('NULL', 'BIGINT', 'UBIGINT') OR (json_type(txt, '$."gearBoxId"') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(txt, '$."gearBoxId"') AS INTEGER) IS NULL) THEN 'gearBoxId' WHEN json_type(txt, '$."gearBox"') NOT IN ('NULL', 'VARCHAR') THEN 'gearBox' WHEN json_type(txt, '$."driveId"') NOT IN ('NULL', 'BIGINT', 'UBIGINT') OR (json_type(txt, '$."driveId"') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(txt, '$."driveId"') AS INTEGER) IS NULL) THEN 'driveId' WHEN json_type(txt, '$."drive"') NOT IN ('NULL', 'VARCHAR') THEN 'drive' WHEN json_type(txt, '$."location"') NOT IN ('NULL', 'VARCHAR') THEN 'location' WHEN json_type(txt, '$."region"') NOT IN ('NULL', 'VARCHAR') THEN 'region' WHEN json_type(txt, '$."race"') NOT IN ('NULL', 'VARCHAR') THEN 'race' WHEN json_type(txt, '$."raceInt"') NOT IN ('NULL', 'BIGINT', 'UBIGINT') OR (json_type(txt, '$."raceInt"') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(txt, '$."raceInt"') AS INTEGER) IS NULL) THEN 'raceInt' END END AS f_type FROM j),
i AS (SELECT *, CASE WHEN value IS NULL THEN 'null_value' WHEN NOT is_obj THEN 'not_json'
                     WHEN f_missing IS NOT NULL THEN 'missing_field' WHEN f_null IS NOT NULL THEN 'null_required'
                     WHEN f_type IS NOT NULL THEN 'wrong_type' END AS reason,
                coalesce(f_missing, f_null, f_type) AS field FROM k)
SELECT "partition", "offset", "timestamp", CASE WHEN key IS NOT NULL THEN decode(key) END AS key, json_extract_string(txt, '$."id"') AS "id", json_extract_string(txt, '$."addDate"') AS "addDate", json_extract(txt, '$."brandId"')::INTEGER AS "brandId", json_extract_string(txt, '$."brand"') AS "brand", json_extract(txt, '$."modelId"')::INTEGER AS "modelId", json_extract_string(txt, '$."model"') AS "model", json_extract_string(txt, '$."title"') AS "title", json_extract_string(txt, '$."desc"') AS "desc", json_extract(txt, '$."priceUsd"')::INTEGER AS "priceUsd", json_extract(txt, '$."year"')::INTEGER AS "year", json_extract_string(txt, '$."link"') AS "link", json_extract(txt, '$."fuelId"')::INTEGER AS "fuelId", json_extract_string(txt, '$."fuel"') AS "fuel", json_extract(txt, '$."gearBoxId"')::INTEGER AS "gearBoxId", json_extract_string(txt, '$."gearBox"') AS "gearBox", json_extract(txt, '$."driveId"')::INTEGER AS "driveId", json_extract_string(txt, '$."drive"') AS "drive", json_extract_string(txt, '$."location"') AS "location", json_extract_string(txt, '$."region"') AS "region", json_extract_string(txt, '$."race"') AS "race", json_extract(txt, '$."raceInt"')::INTEGER AS "raceInt"
FROM i WHERE reason IS NULL
