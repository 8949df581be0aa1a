-- The ppt_ workbooks in the inbox, latest version of each path.
SELECT file_path, MAX(file_modified) AS file_modified, arg_max(file_size, file_modified) AS file_size
FROM workbook_rows
WHERE regexp_extract(file_path, '[^/]*$') LIKE '%ppt\_%' ESCAPE '\'
  AND regexp_extract(file_path, '[^/]*$') LIKE '%.xlsx'
GROUP BY file_path
