-- Brand ids in order of first working day, then binary order with NULL last.
WITH f AS (SELECT brand, MIN(work_date) AS first_work_date FROM stem_movements GROUP BY brand)
SELECT CAST(row_number() OVER (ORDER BY first_work_date, brand ASC NULLS LAST) AS BIGINT) AS idMarca,
       brand AS Marca, first_work_date
FROM f
