-- Variety ids of the facts against the master: both, used_only or master_only.
WITH u AS (SELECT variety_id, CAST(COUNT(*) AS BIGINT) AS used_rows FROM (
             SELECT variety_id FROM stem_movements UNION ALL SELECT variety_id FROM daily_estimates
             UNION ALL SELECT variety_id FROM budget_extract) WHERE variety_id IS NOT NULL GROUP BY 1),
     m AS (SELECT DISTINCT variety_id FROM varieties)
SELECT COALESCE(u.variety_id, m.variety_id) AS variety_id,
       CASE WHEN u.variety_id IS NOT NULL AND m.variety_id IS NOT NULL THEN 'both'
            WHEN u.variety_id IS NOT NULL THEN 'used_only' ELSE 'master_only' END AS status,
       COALESCE(u.used_rows, 0) AS used_rows
FROM u FULL OUTER JOIN m ON u.variety_id = m.variety_id
