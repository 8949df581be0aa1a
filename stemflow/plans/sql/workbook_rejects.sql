-- Every version of the ppt_, cor_ and nof_ workbooks that cannot be loaded, with the reason.
WITH f AS (SELECT *, regexp_extract(file_path, '[^/]*$') AS name FROM workbook_rows WHERE regexp_extract(file_path, '[^/]*$') LIKE '%.xlsx'),
     v AS (SELECT file_path, file_modified,
                  CASE WHEN name LIKE '%ppt\_%' ESCAPE '\' THEN 'ppt_'
                       WHEN name LIKE '%cor\_%' ESCAPE '\' THEN 'cor_'
                       WHEN name LIKE '%nof\_%' ESCAPE '\' THEN 'nof_' END AS feed,
                  COUNT(*) AS n, bool_or(sheet IS NULL) AS null_sheet,
                  COALESCE(bool_or(sheet = 'Base'), FALSE) AS has_base,
                  COALESCE(any_value(cells) FILTER (WHERE sheet = 'Base' AND row_num = 0), []) AS h
           FROM f GROUP BY ALL),
     r AS (SELECT file_path, file_modified, feed,
                  CASE WHEN n = 1 AND null_sheet THEN 'unreadable'
                       WHEN NOT has_base THEN 'no_base_sheet'
                       WHEN feed = 'ppt_' AND NOT (list_contains(h, 'idYear') AND list_contains(h, 'idSemana')
                                                   AND list_contains(h, 'Finca')) THEN 'missing_columns'
                       WHEN feed = 'cor_' AND NOT (list_contains(h, 'IYEAR') AND list_contains(h, 'IDWEEK')
                                                   AND list_contains(h, 'FINCA')) THEN 'missing_columns'
                       WHEN feed = 'nof_' AND NOT (list_contains(h, 'IDYEAR') AND list_contains(h, 'IDWEEK')
                                                   AND list_contains(h, 'FINCA')) THEN 'missing_columns'
                  END AS reason
           FROM v WHERE feed IS NOT NULL)
SELECT * FROM r WHERE reason IS NOT NULL
