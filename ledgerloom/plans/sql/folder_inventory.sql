-- Per base folder and year 2012-2026: folder present, and workbooks directly inside it.
WITH years AS (SELECT CAST(unnest(range(2012, 2027)) AS INTEGER) AS year),
     bases AS (SELECT DISTINCT base_dir FROM report_files),
     c AS (SELECT base_dir, year_folder AS year,
                  count(*) FILTER (WHERE path = base_dir || '/' || CAST(year_folder AS VARCHAR) || '/' || file_name
                                   AND file_name LIKE '%.xlsx' AND NOT starts_with(file_name, '~$')) AS n
           FROM report_files GROUP BY 1, 2)
SELECT b.base_dir, y.year, c.n IS NOT NULL AS found, coalesce(c.n, 0) AS n_files
FROM bases b CROSS JOIN years y LEFT JOIN c ON c.base_dir = b.base_dir AND c.year = y.year
