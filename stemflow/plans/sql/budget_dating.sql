-- Uploaded ppt_ rows with sentinel dates replaced by their ISO week's Thursday and its month.
WITH up AS (
    WITH f AS (SELECT * FROM workbook_rows
               WHERE regexp_extract(file_path, '[^/]*$') LIKE '%ppt\_%' ESCAPE '\' AND regexp_extract(file_path, '[^/]*$') LIKE '%.xlsx'),
         latest AS (SELECT f.* FROM f JOIN (SELECT file_path, MAX(file_modified) AS m FROM f GROUP BY 1) l
                    ON f.file_path = l.file_path AND f.file_modified = l.m),
         hdr AS (SELECT file_path, file_modified, cells AS h FROM latest WHERE sheet = 'Base' AND row_num = 0),
         ok AS (SELECT * FROM hdr WHERE list_contains(h, 'idYear') AND list_contains(h, 'idSemana') AND list_contains(h, 'Finca')),
         d AS (SELECT l.*, ok.h FROM latest l JOIN ok USING (file_path, file_modified)
               WHERE l.sheet = 'Base' AND l.row_num > 0
                 AND NOT COALESCE(list_bool_and(list_transform(l.cells, lambda x: x IS NULL)), TRUE))
    SELECT TRY_CAST(trim(d.cells[list_position(d.h, 'idYear')]) AS INTEGER) AS idYear,
           TRY_CAST(trim(d.cells[list_position(d.h, 'idSemana')]) AS INTEGER) AS idSemana,
           d.cells[list_position(d.h, 'Finca')] AS Finca,
           d.cells[list_position(d.h, 'Producto')] AS Producto,
           TRY_CAST(trim(d.cells[list_position(d.h, 'Tallos')]) AS DOUBLE) AS Tallos,
           d.cells[list_position(d.h, 'Observacion')] AS Observacion,
           DATE '1990-01-01' AS FechaProyectada,
           'Usuario' AS Origen,
           DATE '2024-06-12' AS FechaEjecucion,
           d.file_path AS source_file,
           d.row_num AS source_row
    FROM d
),
     thu AS (SELECT *, CAST(make_date(idYear, 1, 4) - CAST(isodow(make_date(idYear, 1, 4)) - 1 AS INTEGER)
                            + 7 * (idSemana - 1) + 3 AS DATE) AS t
             FROM up),
     ok AS (SELECT *, idYear BETWEEN 2014 AND 2034 AND idSemana BETWEEN 1 AND 53 AND isoyear(t) = idYear AS found
            FROM thu)
SELECT idYear, idSemana, Finca, Producto, Tallos, Observacion,
       CASE WHEN FechaProyectada = DATE '1990-01-01' THEN CASE WHEN found THEN t END ELSE FechaProyectada END
           AS FechaProyectada,
       CASE WHEN FechaProyectada = DATE '1990-01-01' AND found THEN CAST(month(t) AS INTEGER) END AS idMes,
       Origen, FechaEjecucion, source_file, source_row
FROM ok
