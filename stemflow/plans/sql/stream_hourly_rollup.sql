-- Hourly rollup the stopped stream's table must equal.
SELECT date_trunc('hour', system_ts) AS hour_start,
       CAST(year(work_date) * 10000 + month(work_date) * 100 + day(work_date) AS INTEGER) AS FechaInt,
       CAST(hour(system_ts) AS INTEGER) AS Hora, movement_type AS IdTipoMovimiento, kind AS Tipo,
       postharvest_id AS idPostcosecha, block_id AS idBloque, farm_id AS idFinca, variety_id AS idVariedad,
       cut_type AS TipoCorte, brand AS Marca, grade_id AS idGradodeCalidad, CAST(SUM(stems) AS BIGINT) AS Tallos
FROM stem_movements WHERE movement_type IN ('EP', 'RI', 'AP') GROUP BY ALL
