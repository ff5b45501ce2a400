-- Distinct income header layouts, how often, and how they resolve.
WITH tabs AS (
  SELECT file_id, min(sheet_idx) FILTER (WHERE lower(regexp_replace(sheet_name, '^[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{001C}-\x{001F}]+|[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{001C}-\x{001F}]+$', '', 'g')) = 'income') AS income_idx
  FROM sheet_rows GROUP BY file_id),
income AS (
  SELECT DISTINCT s.file_id, s.row_idx, s.cells
  FROM sheet_rows s JOIN tabs t ON s.file_id = t.file_id AND s.sheet_idx = t.income_idx),
hdr AS (
  SELECT file_id, CAST(unnest(generate_series(0, len(cells) - 1)) AS INTEGER) AS pos, cells FROM income WHERE row_idx = 0),
trimmed AS (
  SELECT file_id, pos, cells[pos + 1] AS raw,
         CASE WHEN (cells[pos + 1] IS NULL OR cells[pos + 1] IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN 'Unnamed: ' || CAST(pos AS VARCHAR) ELSE regexp_replace(cells[pos + 1], '^[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{001C}-\x{001F}]+|[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{001C}-\x{001F}]+$', '', 'g') END AS trimmed
  FROM hdr),
cells_long AS (
  SELECT file_id, CAST(unnest(generate_series(0, len(cells) - 1)) AS INTEGER) AS pos, cells FROM income WHERE row_idx > 0),
survivors AS (SELECT DISTINCT file_id, pos FROM cells_long WHERE NOT (cells[pos + 1] IS NULL OR cells[pos + 1] IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))),
all_pos AS (SELECT file_id, pos FROM trimmed UNION SELECT file_id, pos FROM survivors),
named AS (
  SELECT a.file_id, a.pos, coalesce(t.trimmed, 'Unnamed: ' || CAST(a.pos AS VARCHAR)) AS name
  FROM all_pos a LEFT JOIN trimmed t USING (file_id, pos)),
deduped AS (
  SELECT file_id, pos, name, row_number() OVER (PARTITION BY file_id, name ORDER BY pos) - 1 AS nth FROM named),
headers AS (
  SELECT d.file_id, d.pos, CASE WHEN nth = 0 THEN name ELSE name || '.' || CAST(nth AS VARCHAR) END AS header
  FROM deduped d JOIN survivors s USING (file_id, pos)),
matches AS (
  SELECT h.file_id, h.pos, h.header, a.entry_idx, a.target_column, h.header = a.source_header AS exact
  FROM headers h JOIN header_aliases a
    ON h.header = a.source_header OR contains(lower(h.header), lower(a.source_header))
       OR contains(lower(a.source_header), lower(h.header))),
picks AS (
  SELECT file_id, entry_idx, coalesce(min(pos) FILTER (WHERE exact), min(pos)) AS pos FROM matches GROUP BY 1, 2),
winners AS (SELECT file_id, pos, max(entry_idx) AS entry_idx FROM picks GROUP BY 1, 2),
chosen AS (
  SELECT w.file_id, w.pos, h.header, a.target_column AS "column", 'alias' AS rule
  FROM winners w JOIN header_aliases a USING (entry_idx) JOIN headers h USING (file_id, pos)),
kept AS (
  SELECT h.file_id, h.pos, h.header, h.header AS "column", 'kept' AS rule FROM headers h
  WHERE NOT EXISTS (SELECT 1 FROM chosen c WHERE c.file_id = h.file_id AND c.pos = h.pos)
    AND h.header IN (SELECT target_column FROM header_aliases)),
resolved AS (SELECT * FROM chosen UNION ALL SELECT * FROM kept),
per_file AS (
  SELECT t.file_id,
         coalesce(list(h.header ORDER BY h.pos) FILTER (WHERE h.pos IS NOT NULL), []) AS layout,
         coalesce(list(r."column" ORDER BY h.pos) FILTER (WHERE h.pos IS NOT NULL), []) AS mapped
  FROM tabs t LEFT JOIN headers h USING (file_id) LEFT JOIN resolved r ON r.file_id = h.file_id AND r.pos = h.pos
  WHERE t.income_idx IS NOT NULL GROUP BY t.file_id),
targets AS (SELECT list(target_column ORDER BY entry_idx) AS ts FROM header_aliases)
SELECT layout, count(*) AS n_files, any_value(mapped) AS mapped,
       list_filter((SELECT ts FROM targets), lambda x: NOT list_contains(any_value(mapped), x)) AS missing
FROM per_file GROUP BY layout
