-- Movements of the run at 2024-03-01 00:05:00: its window starts at midnight of the day before.
SELECT movement_id, system_ts, work_date, stems, TIMESTAMP '2024-02-29 00:00:00' AS lower_bound
FROM stem_movements
WHERE system_ts BETWEEN TIMESTAMP '2024-02-29 00:00:00' AND TIMESTAMP '2024-03-01 00:05:00'
