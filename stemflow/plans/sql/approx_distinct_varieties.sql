-- Exact movements and distinct varieties per farm and ISO week (the estimate must be this close).
SELECT farm_id, CAST(isoyear(work_date) AS INTEGER) AS iso_year, CAST(week(work_date) AS INTEGER) AS iso_week,
       CAST(COUNT(*) AS BIGINT) AS movements, CAST(COUNT(DISTINCT variety_id) AS BIGINT) AS approx_varieties
FROM stem_movements WHERE variety_id IS NOT NULL GROUP BY ALL
