-- Every brand and cut-type label of the production movements with the id that survives for it.
WITH p AS (SELECT brand, cut_type, stems FROM stem_movements WHERE movement_type IN ('EP', 'RI', 'AP')),
     l AS (SELECT 'brand' AS dimension, brand AS label, CAST(sum(stems) AS BIGINT) AS stems FROM p GROUP BY 2
           UNION ALL SELECT 'cut_type', cut_type, CAST(sum(stems) AS BIGINT) FROM p GROUP BY 2),
     n AS (SELECT *, row_number() OVER (PARTITION BY dimension ORDER BY label ASC NULLS LAST) AS old_id,
                  upper(trim(regexp_replace(nfc_normalize(label), '\s+', ' ', 'g'))) AS normal FROM l)
SELECT dimension, old_id, label, min(old_id) OVER (PARTITION BY dimension, normal) AS new_id, stems FROM n
