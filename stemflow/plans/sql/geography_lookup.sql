-- Highest geography id per block used by the movements, NULL matching NULL.
WITH b AS (SELECT DISTINCT block_id FROM stem_movements),
     g AS (SELECT block_id, MAX(geo_id) AS geo_id FROM geography GROUP BY block_id)
SELECT b.block_id, g.geo_id FROM b LEFT JOIN g ON b.block_id IS NOT DISTINCT FROM g.block_id
