-- Production movements within a system-time range, listed columns only.
SELECT movement_id, movement_type, system_ts, farm_id, variety_id, brand, stems
FROM stem_movements
WHERE movement_type IN ('EP', 'RI', 'AP')
  AND system_ts BETWEEN TIMESTAMP '2024-06-11 00:00:00' AND TIMESTAMP '2024-06-12 00:05:00'
