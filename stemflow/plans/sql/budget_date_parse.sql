-- Projected-date text parsed; ok is false only for non-blank unreadable text.
WITH p AS (SELECT *, CASE WHEN regexp_full_match(projected_date, '\d{4}-\d{2}-\d{2}')
                          THEN try_strptime(projected_date, '%Y-%m-%d')
                          WHEN regexp_full_match(projected_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                          THEN try_strptime(projected_date, '%Y-%m-%d %H:%M:%S') END AS parsed
           FROM budget_extract)
SELECT year, week, farm_id, variety_id, projected_date, parsed,
       (projected_date IS NULL OR trim(projected_date) = '' OR parsed IS NOT NULL) AS ok
FROM p
