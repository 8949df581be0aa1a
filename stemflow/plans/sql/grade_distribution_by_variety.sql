-- Share of each grade in every variety's produced stems.
WITH s AS (SELECT variety_id, grade_id, CAST(SUM(stems) AS BIGINT) AS stems
           FROM stem_movements
           WHERE movement_type IN ('EP', 'RI', 'AP') AND variety_id IS NOT NULL AND stems IS NOT NULL
           GROUP BY ALL)
SELECT variety_id, grade_id, stems,
       CASE WHEN SUM(stems) OVER (PARTITION BY variety_id) <> 0
            THEN stems / SUM(stems) OVER (PARTITION BY variety_id) END AS share
FROM s
