-- Stems per working day and movement type (trimmed, upper case), one column per type.
WITH m AS (SELECT work_date, upper(trim(movement_type)) AS t, COALESCE(stems, 0) AS s FROM stem_movements)
SELECT work_date,
       CAST(SUM(CASE WHEN t = 'EP' THEN s ELSE 0 END) AS BIGINT) AS EP,
       CAST(SUM(CASE WHEN t = 'RI' THEN s ELSE 0 END) AS BIGINT) AS RI,
       CAST(SUM(CASE WHEN t = 'AP' THEN s ELSE 0 END) AS BIGINT) AS AP,
       CAST(SUM(CASE WHEN t = 'TR' THEN s ELSE 0 END) AS BIGINT) AS TR,
       CAST(SUM(CASE WHEN t = 'DV' THEN s ELSE 0 END) AS BIGINT) AS DV,
       CAST(SUM(CASE WHEN t = 'AJ' THEN s ELSE 0 END) AS BIGINT) AS AJ,
       CAST(SUM(CASE WHEN t IN ('EP', 'RI', 'AP', 'TR', 'DV', 'AJ') THEN 0 ELSE s END) AS BIGINT) AS other
FROM m GROUP BY work_date
