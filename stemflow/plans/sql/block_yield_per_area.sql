-- Stems per square metre per block and ISO week with the block's latest geography entry.
WITH s AS (SELECT block_id, CAST(isoyear(work_date) AS INTEGER) AS iso_year,
                  CAST(week(work_date) AS INTEGER) AS iso_week, CAST(SUM(stems) AS BIGINT) AS stems
           FROM stem_movements
           WHERE movement_type IN ('EP', 'RI', 'AP') AND block_id IS NOT NULL GROUP BY ALL),
     g AS (SELECT block_id, MAX(geo_id) AS geo_id FROM geography WHERE block_id IS NOT NULL GROUP BY block_id),
     a AS (SELECT g.block_id, x.area_m2 FROM g JOIN geography x ON x.geo_id = g.geo_id)
SELECT s.block_id, s.iso_year, s.iso_week, s.stems, a.area_m2,
       CASE WHEN a.area_m2 <> 0 THEN s.stems / a.area_m2 END AS stems_per_m2
FROM s LEFT JOIN a ON s.block_id = a.block_id
