-- Movements booked to another working day than system time minus six hours gives.
SELECT movement_id, work_date, CAST(system_ts - INTERVAL 6 HOUR AS DATE) AS expected_date, system_ts,
       CAST(work_date - CAST(system_ts - INTERVAL 6 HOUR AS DATE) AS INTEGER) AS day_gap
FROM stem_movements
WHERE work_date <> CAST(system_ts - INTERVAL 6 HOUR AS DATE)
