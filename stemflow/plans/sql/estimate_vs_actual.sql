-- Estimated against produced stems per ISO week, farm and variety of 2024.
WITH e AS (SELECT CAST(isoyear(production_date) AS INTEGER) AS iso_year,
                  CAST(week(production_date) AS INTEGER) AS iso_week, farm_id, variety_id,
                  CAST(SUM(estimate) AS BIGINT) AS estimated
           FROM daily_estimates
           WHERE production_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
           GROUP BY ALL),
     p AS (SELECT CAST(isoyear(work_date) AS INTEGER) AS iso_year,
                  CAST(week(work_date) AS INTEGER) AS iso_week, farm_id, variety_id,
                  CAST(SUM(stems) AS BIGINT) AS produced
           FROM stem_movements WHERE movement_type IN ('EP', 'RI', 'AP') GROUP BY ALL)
SELECT COALESCE(e.iso_year, p.iso_year) AS iso_year, COALESCE(e.iso_week, p.iso_week) AS iso_week,
       COALESCE(e.farm_id, p.farm_id) AS farm_id, COALESCE(e.variety_id, p.variety_id) AS variety_id,
       e.estimated, p.produced
FROM e FULL OUTER JOIN p
  ON e.iso_year = p.iso_year AND e.iso_week = p.iso_week
 AND e.farm_id IS NOT DISTINCT FROM p.farm_id AND e.variety_id IS NOT DISTINCT FROM p.variety_id
