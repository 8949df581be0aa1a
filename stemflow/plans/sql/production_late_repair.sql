-- Hours with production movements that arrived after 00:05 of the day after they happened.
SELECT date_trunc('hour', system_ts) AS hour_start,
       count(*) FILTER (ingest_ts > CAST(system_ts AS DATE) + INTERVAL 1445 MINUTE) AS missed_rows,
       CAST(sum(stems) FILTER (NOT ingest_ts > CAST(system_ts AS DATE) + INTERVAL 1445 MINUTE) AS BIGINT) AS stems_before,
       CAST(sum(stems) AS BIGINT) AS stems_after
FROM stem_movements WHERE movement_type IN ('EP', 'RI', 'AP') GROUP BY ALL HAVING missed_rows > 0
