-- Farm hours more than three population deviations from the farm's mean hourly total.
WITH h AS (SELECT farm_id, date_trunc('hour', system_ts) AS hour_start, CAST(SUM(stems) AS BIGINT) AS stems
           FROM stem_movements
           WHERE movement_type IN ('EP', 'RI', 'AP') AND farm_id IS NOT NULL AND stems IS NOT NULL
           GROUP BY ALL),
     z AS (SELECT *, (stems - AVG(stems) OVER (PARTITION BY farm_id))
                     / STDDEV_POP(stems) OVER (PARTITION BY farm_id) AS z,
                  STDDEV_POP(stems) OVER (PARTITION BY farm_id) AS sd
           FROM h)
SELECT farm_id, hour_start, stems, z FROM z WHERE sd > 0 AND abs(z) > 3
