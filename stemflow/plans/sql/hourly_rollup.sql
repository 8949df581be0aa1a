-- Stems of the production movement types per working day, hour of day and movement keys.
SELECT CAST(year(work_date) * 10000 + month(work_date) * 100 + day(work_date) AS INTEGER) AS date_key,
       CAST(hour(system_ts) AS INTEGER) AS hour, movement_type, kind, postharvest_id, block_id,
       farm_id, variety_id, cut_type, brand, grade_id, CAST(SUM(stems) AS BIGINT) AS stems
FROM stem_movements
WHERE movement_type IN ('EP', 'RI', 'AP')
GROUP BY ALL
