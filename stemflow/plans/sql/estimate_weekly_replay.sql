-- Estimate fact left by the Monday 12:00 runs of 2024: every covered week, stamped with its Monday.
WITH fc AS (SELECT f.farm_id, c.company_id FROM farms f LEFT JOIN companies c ON f.company_id = c.company_id),
     g AS (SELECT farm_id, MAX(geo_id) AS geo_id FROM geography GROUP BY farm_id),
     e AS (SELECT *, production_date - CAST(isodow(production_date) - 1 AS INTEGER) AS monday FROM daily_estimates)
SELECT 1 AS Estado, e.estimate AS Estimado, e.estimate_1 AS Estimado_1, e.estimate_2 AS Estimado_2,
       CAST(year(e.production_date) * 10000 + month(e.production_date) * 100 + day(e.production_date) AS INTEGER) AS FechaInt,
       e.master_grade_id AS idGrado, e.variety_id AS idVariedad, 0.0::DOUBLE AS p_Gra,
       CAST(e.national_share AS DOUBLE) AS p_Nal, fc.company_id AS IdEmpresa, g.geo_id AS idGeo,
       CAST(e.monday AS TIMESTAMP) + INTERVAL 12 HOUR AS FechaEjecucion
FROM e
LEFT JOIN fc ON e.farm_id = fc.farm_id
LEFT JOIN g ON e.farm_id IS NOT DISTINCT FROM g.farm_id
WHERE e.monday BETWEEN DATE '2024-01-01' AND DATE '2024-12-30'
