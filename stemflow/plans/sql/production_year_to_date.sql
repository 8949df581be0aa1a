-- Weekly and year-to-date stems per farm in ISO year 2024.
WITH w AS (SELECT farm_id, CAST(week(work_date) AS INTEGER) AS iso_week,
                  CAST(SUM(stems) AS BIGINT) AS week_stems
           FROM stem_movements
           WHERE movement_type IN ('EP', 'RI', 'AP') AND isoyear(work_date) = 2024
           GROUP BY ALL)
SELECT farm_id, iso_week, week_stems,
       CAST(SUM(week_stems) OVER (PARTITION BY farm_id ORDER BY iso_week
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS ytd_stems
FROM w
