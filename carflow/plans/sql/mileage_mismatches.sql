-- listings whose mileage text and number disagree or where only one is given
WITH l AS (SELECT seq, race, raceInt, nullif(regexp_extract(regexp_replace(race, '^\s+|\s+$', '', 'g'), '^([0-9]+)', 1), '') AS lead FROM car_listings)
SELECT seq, race, raceInt,
       CASE WHEN (race IS NULL) <> (raceInt IS NULL) THEN 'one_missing' ELSE 'differs' END AS problem
FROM l
WHERE (race IS NULL) <> (raceInt IS NULL)
   OR (race IS NOT NULL AND raceInt IS NOT NULL AND (lead IS NULL OR lead::HUGEINT <> raceInt))
