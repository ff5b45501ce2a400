-- Workbooks a load opens, with their year folder.
SELECT file_id, path, year, file_name FROM (SELECT file_id, path, year_folder AS year, file_name, modified_at FROM report_files
WHERE file_name LIKE '%.xlsx' AND NOT starts_with(file_name, '~$') AND NOT starts_with(file_name, '_')
  AND NOT starts_with(file_name, '.') AND size_bytes > 0 AND year_folder BETWEEN 2012 AND 2026)
