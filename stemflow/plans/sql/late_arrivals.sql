-- Per working day: rows, rows ingested more than ten minutes late, their stems, largest delay.
SELECT work_date, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(SUM(CASE WHEN ingest_ts > system_ts + INTERVAL 10 MINUTE THEN 1 ELSE 0 END) AS BIGINT) AS late_rows,
       CAST(SUM(CASE WHEN ingest_ts > system_ts + INTERVAL 10 MINUTE THEN stems END) AS BIGINT) AS late_stems,
       CAST(MAX(trunc(epoch_us(ingest_ts - system_ts) / 1000000.0)) AS BIGINT) AS max_delay_seconds
FROM stem_movements GROUP BY work_date
