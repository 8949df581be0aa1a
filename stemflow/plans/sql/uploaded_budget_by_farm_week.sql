-- Uploaded ppt_ budget stems per ISO year, week and resolved farm.
WITH f AS (SELECT * FROM workbook_rows
           WHERE regexp_extract(file_path, '[^/]*$') LIKE '%ppt\_%' ESCAPE '\' AND regexp_extract(file_path, '[^/]*$') LIKE '%.xlsx'),
     latest AS (SELECT f.* FROM f JOIN (SELECT file_path, MAX(file_modified) AS m FROM f GROUP BY 1) l
                ON f.file_path = l.file_path AND f.file_modified = l.m),
     hdr AS (SELECT file_path, file_modified, cells AS h FROM latest WHERE sheet = 'Base' AND row_num = 0
               AND list_contains(cells, 'idYear') AND list_contains(cells, 'idSemana') AND list_contains(cells, 'Finca')),
     d AS (SELECT l.cells, hdr.h FROM latest l JOIN hdr USING (file_path, file_modified)
           WHERE l.sheet = 'Base' AND l.row_num > 0),
     t AS (SELECT TRY_CAST(trim(cells[list_position(h, 'idYear')]) AS INTEGER) AS year,
                  TRY_CAST(trim(cells[list_position(h, 'idSemana')]) AS INTEGER) AS week,
                  cells[list_position(h, 'Finca')] AS name,
                  TRY_CAST(trim(cells[list_position(h, 'Tallos')]) AS DOUBLE) AS stems FROM d),
     fk AS (SELECT upper(trim(regexp_replace(strip_accents(farm_name), '\s+', ' ', 'g'))) AS k, CASE WHEN COUNT(*) = 1 THEN MIN(farm_id) END AS farm_id
            FROM farms GROUP BY 1)
SELECT t.year, t.week, fk.farm_id, SUM(t.stems) AS stems, CAST(COUNT(*) AS BIGINT) AS rows
FROM t LEFT JOIN fk ON upper(trim(regexp_replace(strip_accents(t.name), '\s+', ' ', 'g'))) = fk.k
GROUP BY ALL
