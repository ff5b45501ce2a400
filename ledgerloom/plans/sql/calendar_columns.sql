-- Calendar columns of discovered files that name a month.
WITH d AS (SELECT file_id, year, CAST(coalesce(list_filter(list_transform(list_transform(regexp_split_to_array(upper(translate(file_name, '_-', '  ')), '\s+'), lambda t: regexp_replace(t, '^[.,;:()]+|[.,;:()]+$', '', 'g')), lambda x: CASE x WHEN 'JANUARY' THEN 1 WHEN 'JAN' THEN 1 WHEN 'FEBRUARY' THEN 2 WHEN 'FEB' THEN 2 WHEN 'MARCH' THEN 3 WHEN 'MAR' THEN 3 WHEN 'APRIL' THEN 4 WHEN 'APR' THEN 4 WHEN 'MAY' THEN 5 WHEN 'MAY' THEN 5 WHEN 'JUNE' THEN 6 WHEN 'JUN' THEN 6 WHEN 'JULY' THEN 7 WHEN 'JUL' THEN 7 WHEN 'AUGUST' THEN 8 WHEN 'AUG' THEN 8 WHEN 'SEPTEMBER' THEN 9 WHEN 'SEP' THEN 9 WHEN 'OCTOBER' THEN 10 WHEN 'OCT' THEN 10 WHEN 'NOVEMBER' THEN 11 WHEN 'NOV' THEN 11 WHEN 'DECEMBER' THEN 12 WHEN 'DEC' THEN 12 WHEN 'SEPT' THEN 9 END), lambda v: v IS NOT NULL)[1], 0) AS INTEGER) AS m FROM (SELECT file_id, path, year_folder AS year, file_name, modified_at FROM report_files
WHERE file_name LIKE '%.xlsx' AND NOT starts_with(file_name, '~$') AND NOT starts_with(file_name, '_')
  AND NOT starts_with(file_name, '.') AND size_bytes > 0 AND year_folder BETWEEN 2012 AND 2026))
SELECT file_id, year, m AS month_number, strftime(make_date(year, m, 1), '%B') AS month_name,
       make_date(year, m, 1) AS disbursement_date
FROM d WHERE m <> 0
