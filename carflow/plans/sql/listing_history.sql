-- versions of each listing: runs of arrivals with equal fields
WITH t AS (SELECT *, to_json(struct_pack(addDate, brandId, brand, modelId, model, title, "desc", priceUsd, year, link, fuelId, fuel,
             gearBoxId, gearBox, driveId, drive, location, region, race, raceInt))::VARCHAR AS fields FROM car_listings),
b AS (SELECT *, coalesce(fields <> lag(fields) OVER (PARTITION BY id ORDER BY seq), true)::INT AS begins FROM t),
v AS (SELECT *, sum(begins) OVER (PARTITION BY id ORDER BY seq)::BIGINT AS version FROM b),
n AS (SELECT id, version, min(seq) AS from_seq, count(*) AS n_rows FROM v GROUP BY id, version)
SELECT l.* EXCLUDE (seq, source_file), n.version, n.from_seq,
       lead(n.from_seq) OVER (PARTITION BY n.id ORDER BY n.version) AS to_seq, n.n_rows
FROM n JOIN car_listings l ON l.seq = n.from_seq
