-- Estimate fact of the run at 2024-06-12 12:00:00: the ISO week 2024-06-10 to 2024-06-16.
WITH fc AS (SELECT f.farm_id, c.company_id FROM farms f LEFT JOIN companies c ON f.company_id = c.company_id),
     g AS (SELECT farm_id, MAX(geo_id) AS geo_id FROM geography GROUP BY farm_id)
SELECT 1 AS Estado, e.estimate AS Estimado, e.estimate_1 AS Estimado_1, e.estimate_2 AS Estimado_2,
       CAST(year(e.production_date) * 10000 + month(e.production_date) * 100 + day(e.production_date) AS INTEGER) AS FechaInt,
       e.master_grade_id AS idGrado, e.variety_id AS idVariedad, 0.0::DOUBLE AS p_Gra,
       CAST(e.national_share AS DOUBLE) AS p_Nal, fc.company_id AS IdEmpresa, g.geo_id AS idGeo,
       TIMESTAMP '2024-06-12 12:00:00' AS FechaEjecucion
FROM daily_estimates e
LEFT JOIN fc ON e.farm_id = fc.farm_id
LEFT JOIN g ON e.farm_id IS NOT DISTINCT FROM g.farm_id
WHERE e.production_date BETWEEN DATE '2024-06-10' AND DATE '2024-06-16'
