-- Every data row of the latest ppt_ workbooks aligned by header name.
WITH f AS (SELECT * FROM workbook_rows
           WHERE regexp_extract(file_path, '[^/]*$') LIKE '%ppt\_%' ESCAPE '\' AND regexp_extract(file_path, '[^/]*$') LIKE '%.xlsx'),
     latest AS (SELECT f.* FROM f JOIN (SELECT file_path, MAX(file_modified) AS m FROM f GROUP BY 1) l
                ON f.file_path = l.file_path AND f.file_modified = l.m),
     hdr AS (SELECT file_path, file_modified, any_value(cells) FILTER (WHERE row_num = 0) AS h
             FROM latest WHERE sheet = 'Base' GROUP BY ALL),
     d AS (SELECT l.*, hdr.h FROM latest l JOIN hdr USING (file_path, file_modified)
           WHERE l.sheet = 'Base' AND l.row_num > 0)
SELECT d.cells[list_position(d.h, 'idYear')] AS idYear,
       d.cells[list_position(d.h, 'idSemana')] AS idSemana,
       d.cells[list_position(d.h, 'Finca')] AS Finca,
       d.cells[list_position(d.h, 'Producto')] AS Producto,
       d.cells[list_position(d.h, 'Tallos')] AS Tallos,
       d.cells[list_position(d.h, 'Observacion')] AS Observacion,
       d.cells[list_position(d.h, 'Comentario')] AS Comentario,
       d.file_path AS source_file, d.row_num AS source_row
FROM d
