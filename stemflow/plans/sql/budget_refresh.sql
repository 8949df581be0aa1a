-- System budget of the requested years on an empty target; unreadable dates left out.
WITH p AS (SELECT *, CASE WHEN regexp_full_match(projected_date, '\d{4}-\d{2}-\d{2}')
                          THEN try_strptime(projected_date, '%Y-%m-%d')
                          WHEN regexp_full_match(projected_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                          THEN try_strptime(projected_date, '%Y-%m-%d %H:%M:%S') END AS parsed
           FROM budget_extract WHERE year BETWEEN 2018 AND 2026)
SELECT year, week, farm_id, variety_id, parsed AS FechaProyectada, budget_stems, gross_stems,
       'Sistema' AS Origen, TIMESTAMP '2024-06-12 12:00:00' AS FechaEjecucion
FROM p WHERE projected_date IS NULL OR trim(projected_date) = '' OR parsed IS NOT NULL
