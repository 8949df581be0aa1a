-- The busiest hour of each post-harvest site on each working day; the earliest on a tie.
WITH h AS (SELECT work_date, postharvest_id, date_trunc('hour', system_ts) AS hour, sum(stems) AS stems
           FROM stem_movements WHERE movement_type IN ('EP', 'RI', 'AP') GROUP BY ALL)
SELECT work_date, postharvest_id, CAST(sum(stems) AS BIGINT) AS stems,
       first(hour ORDER BY stems DESC, hour) FILTER (stems IS NOT NULL) AS peak_hour, CAST(max(stems) AS BIGINT) AS peak_stems
FROM h GROUP BY ALL
