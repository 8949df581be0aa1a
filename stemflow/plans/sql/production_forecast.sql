-- Least-squares weekly trend per farm over weeks 1 to 39 of 2024, predicted for weeks 40 to 52.
WITH w AS (SELECT farm_id, CAST(week(work_date) AS INTEGER) AS iso_week, CAST(SUM(stems) AS BIGINT) AS stems
           FROM stem_movements
           WHERE movement_type IN ('EP', 'RI', 'AP') AND farm_id IS NOT NULL AND stems IS NOT NULL
             AND isoyear(work_date) = 2024
           GROUP BY ALL),
     f AS (SELECT farm_id, regr_slope(stems, iso_week) AS b, regr_intercept(stems, iso_week) AS a
           FROM w WHERE iso_week BETWEEN 1 AND 39 GROUP BY farm_id HAVING COUNT(*) >= 2),
     k AS (SELECT farm_id, a, b, CAST(unnest(range(40, 53)) AS INTEGER) AS iso_week FROM f)
SELECT k.farm_id, k.iso_week, k.a + k.b * k.iso_week AS predicted, w.stems AS actual
FROM k LEFT JOIN w ON k.farm_id = w.farm_id AND k.iso_week = w.iso_week
