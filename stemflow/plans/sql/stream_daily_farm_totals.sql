-- Movements, stems and latest system time per working day and farm.
SELECT work_date, farm_id, CAST(COUNT(*) AS BIGINT) AS movements, CAST(SUM(stems) AS BIGINT) AS stems,
       MAX(system_ts) AS last_system_ts
FROM stem_movements WHERE movement_type IN ('EP', 'RI', 'AP') GROUP BY ALL
