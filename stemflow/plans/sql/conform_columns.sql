-- Daily estimates shaped to the projection fact's columns.
SELECT CAST(year(production_date) * 10000 + month(production_date) * 100 + day(production_date) AS INTEGER) AS FechaInt,
       projection AS Tallos, master_grade_id AS idGrado, variety_id AS idVariedad,
       CAST(national_share AS DOUBLE) AS p_Nal, CAST(NULL AS BIGINT) AS IdEmpresa,
       CAST(NULL AS BIGINT) AS idGeo, CAST(NULL AS TIMESTAMP) AS FechaEjecucion
FROM daily_estimates
