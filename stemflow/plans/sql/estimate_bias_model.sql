-- Per farm, the least-squares factor through the origin from weekly estimates to production.
WITH e AS (SELECT farm_id, week(production_date) AS wk, SUM(estimate) AS e FROM daily_estimates
           WHERE farm_id IS NOT NULL AND isoyear(production_date) = 2024 GROUP BY ALL),
     p AS (SELECT farm_id, week(work_date) AS wk, SUM(stems) AS p FROM stem_movements
           WHERE movement_type IN ('EP', 'RI', 'AP') AND farm_id IS NOT NULL AND isoyear(work_date) = 2024
           GROUP BY ALL),
     j AS (SELECT e.farm_id, CAST(e.e AS DOUBLE) AS e, CAST(p.p AS DOUBLE) AS p
           FROM e JOIN p ON e.farm_id = p.farm_id AND e.wk = p.wk WHERE e.e IS NOT NULL AND p.p IS NOT NULL)
SELECT farm_id, CAST(COUNT(*) AS BIGINT) AS weeks,
       CASE WHEN SUM(e * e) <> 0 THEN SUM(e * p) / SUM(e * e) END AS factor
FROM j GROUP BY farm_id
