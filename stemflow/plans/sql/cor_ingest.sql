-- Rows of the latest loadable cor_ workbooks, on an empty target.
WITH f AS (SELECT * FROM workbook_rows
           WHERE regexp_extract(file_path, '[^/]*$') LIKE '%cor\_%' ESCAPE '\' AND regexp_extract(file_path, '[^/]*$') LIKE '%.xlsx'),
     latest AS (SELECT f.* FROM f JOIN (SELECT file_path, MAX(file_modified) AS m FROM f GROUP BY 1) l
                ON f.file_path = l.file_path AND f.file_modified = l.m),
     hdr AS (SELECT file_path, file_modified, cells AS h FROM latest WHERE sheet = 'Base' AND row_num = 0),
     ok AS (SELECT * FROM hdr WHERE list_contains(h, 'IYEAR') AND list_contains(h, 'IDWEEK') AND list_contains(h, 'FINCA')),
     d AS (SELECT l.*, ok.h FROM latest l JOIN ok USING (file_path, file_modified)
           WHERE l.sheet = 'Base' AND l.row_num > 0
             AND NOT COALESCE(list_bool_and(list_transform(l.cells, lambda x: x IS NULL)), TRUE))
SELECT TRY_CAST(trim(d.cells[list_position(d.h, 'IYEAR')]) AS INTEGER) AS IYEAR,
       TRY_CAST(trim(d.cells[list_position(d.h, 'IDWEEK')]) AS INTEGER) AS IDWEEK,
       d.cells[list_position(d.h, 'FINCA')] AS FINCA,
       d.cells[list_position(d.h, 'PRODUCTO')] AS PRODUCTO,
       TRY_CAST(trim(d.cells[list_position(d.h, 'TALLOS')]) AS DOUBLE) AS TALLOS,
       'Usuario' AS Origen,
       DATE '2024-06-12' AS FechaEjecucion,
       d.file_path AS source_file,
       d.row_num AS source_row
FROM d
