-- Brand and cut-type spellings that share a normal form with another spelling.
WITH l AS (SELECT 'brand' AS col, brand AS raw, CAST(COUNT(*) AS BIGINT) AS rows
           FROM stem_movements WHERE brand IS NOT NULL GROUP BY 2
           UNION ALL
           SELECT 'cut_type', cut_type, CAST(COUNT(*) AS BIGINT) FROM stem_movements WHERE cut_type IS NOT NULL GROUP BY 2),
     n AS (SELECT *, upper(trim(regexp_replace(nfc_normalize(raw), '\s+', ' ', 'g'))) AS normal FROM l)
SELECT col AS "column", normal, raw, rows FROM n
QUALIFY COUNT(*) OVER (PARTITION BY col, normal) >= 2
