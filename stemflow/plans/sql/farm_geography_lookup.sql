-- Highest geography id per farm used by the daily estimates, NULL matching NULL.
WITH f AS (SELECT DISTINCT farm_id FROM daily_estimates),
     g AS (SELECT farm_id, MAX(geo_id) AS geo_id FROM geography GROUP BY farm_id)
SELECT f.farm_id, g.geo_id FROM f LEFT JOIN g ON f.farm_id IS NOT DISTINCT FROM g.farm_id
