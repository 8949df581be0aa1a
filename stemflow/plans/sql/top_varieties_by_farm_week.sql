-- The three most produced varieties per farm and ISO week, ties by variety id.
WITH s AS (SELECT farm_id, CAST(isoyear(work_date) AS INTEGER) AS iso_year,
                  CAST(week(work_date) AS INTEGER) AS iso_week, variety_id,
                  CAST(SUM(stems) AS BIGINT) AS stems
           FROM stem_movements
           WHERE movement_type IN ('EP', 'RI', 'AP') AND farm_id IS NOT NULL
             AND variety_id IS NOT NULL AND stems IS NOT NULL
           GROUP BY ALL),
     r AS (SELECT *, CAST(row_number() OVER (PARTITION BY farm_id, iso_year, iso_week
                                             ORDER BY stems DESC, variety_id) AS INTEGER) AS rank
           FROM s)
SELECT farm_id, iso_year, iso_week, rank, variety_id, stems FROM r WHERE rank <= 3
