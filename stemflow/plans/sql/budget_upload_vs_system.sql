-- Uploaded against system budget stems per ISO week, farm and master product.
WITH f AS (SELECT * FROM workbook_rows
           WHERE regexp_extract(file_path, '[^/]*$') LIKE '%ppt\_%' ESCAPE '\' AND regexp_extract(file_path, '[^/]*$') LIKE '%.xlsx'),
     latest AS (SELECT * FROM f SEMI JOIN (SELECT file_path, max(file_modified) AS file_modified FROM f GROUP BY 1)
                USING (file_path, file_modified)),
     hdr AS (SELECT file_path, cells AS h FROM latest WHERE sheet = 'Base' AND row_num = 0
             AND list_has_all(cells, ['idYear', 'idSemana', 'Finca'])),
     t AS (SELECT TRY_CAST(trim(cells[list_position(h, 'idYear')]) AS INTEGER) AS year,
                  TRY_CAST(trim(cells[list_position(h, 'idSemana')]) AS INTEGER) AS week,
                  upper(trim(regexp_replace(strip_accents(cells[list_position(h, 'Finca')]), '\s+', ' ', 'g'))) AS farm_key,
                  upper(trim(regexp_replace(strip_accents(cells[list_position(h, 'Producto')]), '\s+', ' ', 'g'))) AS product_key,
                  TRY_CAST(trim(cells[list_position(h, 'Tallos')]) AS DOUBLE) AS stems
           FROM latest JOIN hdr USING (file_path) WHERE sheet = 'Base' AND row_num > 0),
     fk AS (SELECT upper(trim(regexp_replace(strip_accents(farm_name), '\s+', ' ', 'g'))) AS farm_key,
                   CASE WHEN count(*) = 1 THEN min(farm_id) END AS farm_id FROM farms GROUP BY 1),
     mk AS (SELECT upper(trim(regexp_replace(strip_accents(name), '\s+', ' ', 'g'))) AS product_key,
                   CASE WHEN count(DISTINCT master_id) = 1 THEN min(master_id) END AS master_id
            FROM (SELECT master_id, unnest([master, master_es]) AS name FROM product_masters) GROUP BY 1),
     s AS (SELECT b.year, b.week, b.farm_id, m.master_id, budget_stems
           FROM budget_extract b LEFT JOIN varieties v USING (variety_id) LEFT JOIN products p USING (product_id)
                LEFT JOIN product_masters m ON m.master_id = p.master_id),
     u AS (SELECT year, week, farm_id, master_id, stems AS up, NULL AS sys
           FROM t LEFT JOIN fk USING (farm_key) LEFT JOIN mk USING (product_key) WHERE stems IS NOT NULL
           UNION ALL SELECT year, week, farm_id, master_id, NULL, budget_stems FROM s)
SELECT year, week, farm_id, master_id, sum(up) AS uploaded_stems, CAST(sum(sys) AS BIGINT) AS system_stems,
       CAST(coalesce(sum(up), 0) - coalesce(sum(sys), 0) AS DOUBLE) AS difference
FROM u GROUP BY ALL
