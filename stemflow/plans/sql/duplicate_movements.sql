-- Movement ids delivered more than once.
SELECT movement_id, CAST(COUNT(*) AS BIGINT) AS copies,
       COUNT(DISTINCT (movement_type, kind, work_date, system_ts, postharvest_id, block_id, farm_id,
                       variety_id, cut_type, brand, grade_id, stems, ingest_ts)) = 1 AS identical,
       MIN(ingest_ts) AS first_ingest_ts, MAX(ingest_ts) AS last_ingest_ts
FROM stem_movements GROUP BY movement_id HAVING COUNT(*) >= 2
