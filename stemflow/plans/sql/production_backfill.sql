-- The whole production fact rebuilt from every production movement.
WITH h AS (SELECT movement_type, kind, work_date, postharvest_id, block_id, farm_id, variety_id, cut_type,
                  brand, grade_id, date_trunc('hour', system_ts) AS hour_start, CAST(SUM(stems) AS BIGINT) AS stems
           FROM stem_movements
           WHERE movement_type IN ('EP', 'RI', 'AP')
           GROUP BY ALL),
     fc AS (SELECT f.farm_id, c.company_id FROM farms f LEFT JOIN companies c ON f.company_id = c.company_id),
     g AS (SELECT block_id, MAX(geo_id) AS geo_id FROM geography GROUP BY block_id),
     b AS (SELECT brand, row_number() OVER (ORDER BY brand ASC NULLS LAST) AS id FROM (SELECT DISTINCT brand FROM h)),
     c AS (SELECT cut_type, row_number() OVER (ORDER BY cut_type ASC NULLS LAST) AS id FROM (SELECT DISTINCT cut_type FROM h))
SELECT CAST(year(h.work_date) * 10000 + month(h.work_date) * 100 + day(h.work_date) AS INTEGER) AS FechaInt,
       CAST(hour(h.hour_start) AS INTEGER) AS Hora, h.movement_type AS IdTipoMovimiento, h.stems AS Tallos,
       h.kind AS Tipo, h.grade_id AS idGradodeCalidad, h.postharvest_id AS idPostcosecha,
       h.variety_id AS idVariedad, fc.company_id AS IdEmpresa, g.geo_id AS idGeo,
       CAST(c.id AS BIGINT) AS idTipoCorte, CAST(b.id AS BIGINT) AS idMarca,
       TIMESTAMP '2025-01-10 00:00:00' AS FechaEjecucion, h.hour_start
FROM h
LEFT JOIN fc ON h.farm_id = fc.farm_id
LEFT JOIN g ON h.block_id IS NOT DISTINCT FROM g.block_id
LEFT JOIN b ON h.brand IS NOT DISTINCT FROM b.brand
LEFT JOIN c ON h.cut_type IS NOT DISTINCT FROM c.cut_type
