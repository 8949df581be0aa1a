-- Monthly means of valid soil-moisture readings per farm and depth.
WITH named AS (SELECT * FROM workbook_rows WHERE regexp_extract(file_path, '[^/]*$') LIKE 'tensiometria\_%.xlsx' ESCAPE '\'),
     latest AS (SELECT * FROM named SEMI JOIN (SELECT file_path, max(file_modified) AS file_modified FROM named GROUP BY 1)
                USING (file_path, file_modified)),
     header AS (SELECT file_path, cells AS names FROM latest WHERE sheet = 'Base' AND row_num = 0),
     cell AS (SELECT trim(cells[list_position(names, 'Fecha')]) AS d, trim(cells[list_position(names, 'Bloque')]) AS b,
                     trim(cells[list_position(names, 'Profundidad')]) AS p, trim(cells[list_position(names, 'Lectura')]) AS r
              FROM latest JOIN header USING (file_path) WHERE sheet = 'Base' AND row_num > 0),
     read AS (SELECT TRY_CAST(d AS DOUBLE) AS d, CAST(b[3:] AS BIGINT) AS block_id, TRY_CAST(p AS INTEGER) AS depth,
                     TRY_CAST(r AS DOUBLE) AS r
              FROM cell WHERE regexp_full_match(b, 'B-[0-9]+') AND TRY_CAST(d AS DOUBLE) IS NOT NULL AND TRY_CAST(r AS DOUBLE) IS NOT NULL),
     farm AS (SELECT block_id, arg_max_null(farm_id, geo_id) AS farm_id FROM geography GROUP BY 1)
SELECT farm_id, depth, CAST(date_trunc('month', DATE '1899-12-30' + CAST(floor(d) AS INTEGER)) AS DATE) AS month,
       count(*) AS readings, avg(r) AS mean_reading,
       max(TIMESTAMP '1899-12-30' + to_seconds(CAST(round(d * 86400) AS BIGINT))) AS last_reading_at
FROM read LEFT JOIN farm USING (block_id) GROUP BY ALL
