-- What each table of a freshly filled warehouse holds.
WITH farm AS (SELECT farm_id, c.company_id FROM farms LEFT JOIN companies c USING (company_id)),
     m AS (SELECT * FROM stem_movements WHERE movement_type IN ('EP', 'RI', 'AP') AND system_ts <= TIMESTAMP '2024-06-12 12:00:00'),
     p AS (SELECT farm_id, sum(stems) AS stems FROM m
           GROUP BY date_trunc('hour', system_ts), movement_type, kind, work_date, postharvest_id, block_id, farm_id,
                    variety_id, cut_type, brand, grade_id),
     e AS (SELECT * FROM daily_estimates WHERE production_date >= DATE '2024-06-10'),
     b AS (SELECT * FROM budget_extract WHERE year BETWEEN 2018 AND 2026
           AND (projected_date IS NULL OR trim(projected_date) = ''
                OR regexp_full_match(projected_date, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?') AND TRY_CAST(projected_date AS TIMESTAMP) IS NOT NULL))
SELECT 'production' AS target, count(*) AS rows, CAST(sum(stems) AS BIGINT) AS total_stems,
       count(*) FILTER (WHERE company_id IS NULL) AS no_company FROM p LEFT JOIN farm USING (farm_id)
UNION ALL SELECT 'brand', count(*), NULL, NULL FROM (SELECT DISTINCT brand FROM m)
UNION ALL SELECT 'cut_type', count(*), NULL, NULL FROM (SELECT DISTINCT cut_type FROM m)
UNION ALL SELECT 'estimate', count(*), CAST(sum(estimate) AS BIGINT), count(*) FILTER (WHERE company_id IS NULL)
          FROM e LEFT JOIN farm USING (farm_id) WHERE production_date <= DATE '2024-06-16'
UNION ALL SELECT 'projection', count(*), CAST(sum(projection) AS BIGINT), count(*) FILTER (WHERE company_id IS NULL)
          FROM e LEFT JOIN farm USING (farm_id) WHERE production_date <= DATE '2024-08-11'
UNION ALL SELECT 'budget', count(*), CAST(sum(budget_stems) AS BIGINT), NULL FROM b
UNION ALL SELECT 'product', count(*), NULL, NULL FROM varieties
