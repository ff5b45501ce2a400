-- Surviving income-sheet columns with de-duplicated trimmed headers.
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
  FROM deduped d JOIN survivors s USING (file_id, pos))
SELECT file_id, pos, header FROM headers
