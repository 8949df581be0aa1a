-- Budgeted against produced stems per ISO week and farm of 2024.
WITH b AS (SELECT week, farm_id, CAST(SUM(budget_stems) AS BIGINT) AS budget
           FROM budget_extract WHERE year = 2024 GROUP BY ALL),
     p AS (SELECT CAST(week(work_date) AS INTEGER) AS week, farm_id,
                  CAST(SUM(stems) AS BIGINT) AS produced
           FROM stem_movements
           WHERE movement_type IN ('EP', 'RI', 'AP') AND isoyear(work_date) = 2024
           GROUP BY ALL)
SELECT COALESCE(b.week, p.week) AS week, COALESCE(b.farm_id, p.farm_id) AS farm_id, b.budget, p.produced
FROM b FULL OUTER JOIN p ON b.week = p.week AND b.farm_id IS NOT DISTINCT FROM p.farm_id
