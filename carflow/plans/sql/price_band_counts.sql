-- listings per brand and price band with the band's share of the brand
WITH b AS (SELECT brand, CASE WHEN priceUsd <= 0 THEN 'le_0' WHEN priceUsd < 1000 THEN 'lt_1k'
                      WHEN priceUsd < 5000 THEN 'lt_5k' WHEN priceUsd < 10000 THEN 'lt_10k'
                      WHEN priceUsd < 25000 THEN 'lt_25k' WHEN priceUsd < 50000 THEN 'lt_50k' ELSE 'ge_50k' END AS band
           FROM car_listings)
SELECT brand, band, count(*) AS n_listings, count(*) / sum(count(*)) OVER (PARTITION BY brand) AS share
FROM b GROUP BY brand, band
