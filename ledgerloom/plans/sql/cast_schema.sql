-- Typed income rows with zero-filled amounts.
WITH tabs AS (
  SELECT file_id, min(sheet_idx) FILTER (WHERE lower(regexp_replace(sheet_name, '^[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{001C}-\x{001F}]+|[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{001C}-\x{001F}]+$', '', 'g')) = 'income') AS income_idx
  FROM sheet_rows GROUP BY file_id),
income AS (
  SELECT DISTINCT s.file_id, s.row_idx, s.cells
  FROM sheet_rows s JOIN tabs t ON s.file_id = t.file_id AND s.sheet_idx = t.income_idx),
data_rows AS (
  SELECT file_id, row_idx, cells FROM income
  WHERE row_idx > 0 AND len(list_filter(cells, lambda c: NOT (c IS NULL OR c IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')))) > 0),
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
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY file_id, "column" ORDER BY rule, pos) AS n FROM resolved),
positions AS (
  SELECT file_id,
         min(pos) FILTER (WHERE "column" = 'state') AS pos_state,
         min(pos) FILTER (WHERE "column" = 'lg_count') AS pos_lg_count,
         min(pos) FILTER (WHERE "column" = 'statutory_allocation') AS pos_statutory_allocation,
         min(pos) FILTER (WHERE "column" = 'oil_derivation') AS pos_oil_derivation,
         min(pos) FILTER (WHERE "column" = 'exchange_gain_difference') AS pos_exchange_gain_difference,
         min(pos) FILTER (WHERE "column" = 'total_ecology_fund') AS pos_total_ecology_fund,
         min(pos) FILTER (WHERE "column" = 'gross_vat_allocation') AS pos_gross_vat_allocation,
         min(pos) FILTER (WHERE "column" = 'others_income') AS pos_others_income,
         min(pos) FILTER (WHERE "column" = 'total_gross_amount') AS pos_total_gross_amount
  FROM ranked WHERE n = 1 GROUP BY file_id),
projected AS (
  SELECT d.file_id, d.row_idx,
         CASE WHEN (d.cells[p.pos_state + 1] IS NULL OR d.cells[p.pos_state + 1] IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN NULL ELSE d.cells[p.pos_state + 1] END AS state,
         CASE WHEN (d.cells[p.pos_lg_count + 1] IS NULL OR d.cells[p.pos_lg_count + 1] IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN NULL ELSE d.cells[p.pos_lg_count + 1] END AS lg_count,
         CASE WHEN (d.cells[p.pos_statutory_allocation + 1] IS NULL OR d.cells[p.pos_statutory_allocation + 1] IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN NULL ELSE d.cells[p.pos_statutory_allocation + 1] END AS statutory_allocation,
         CASE WHEN (d.cells[p.pos_oil_derivation + 1] IS NULL OR d.cells[p.pos_oil_derivation + 1] IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN NULL ELSE d.cells[p.pos_oil_derivation + 1] END AS oil_derivation,
         CASE WHEN (d.cells[p.pos_exchange_gain_difference + 1] IS NULL OR d.cells[p.pos_exchange_gain_difference + 1] IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN NULL ELSE d.cells[p.pos_exchange_gain_difference + 1] END AS exchange_gain_difference,
         CASE WHEN (d.cells[p.pos_total_ecology_fund + 1] IS NULL OR d.cells[p.pos_total_ecology_fund + 1] IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN NULL ELSE d.cells[p.pos_total_ecology_fund + 1] END AS total_ecology_fund,
         CASE WHEN (d.cells[p.pos_gross_vat_allocation + 1] IS NULL OR d.cells[p.pos_gross_vat_allocation + 1] IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN NULL ELSE d.cells[p.pos_gross_vat_allocation + 1] END AS gross_vat_allocation,
         CASE WHEN (d.cells[p.pos_others_income + 1] IS NULL OR d.cells[p.pos_others_income + 1] IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN NULL ELSE d.cells[p.pos_others_income + 1] END AS others_income,
         CASE WHEN (d.cells[p.pos_total_gross_amount + 1] IS NULL OR d.cells[p.pos_total_gross_amount + 1] IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN NULL ELSE d.cells[p.pos_total_gross_amount + 1] END AS total_gross_amount,
         p.pos_state IS NOT NULL AS has_state
  FROM data_rows d LEFT JOIN positions p USING (file_id)),
keyed AS (
  SELECT *, CASE WHEN state IS NULL THEN 'NAN' ELSE upper(regexp_replace(state, '^[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{001C}-\x{001F}]+|[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{001C}-\x{001F}]+$', '', 'g')) END AS key FROM projected),
valid AS (
  SELECT k.*, coalesce(b.display_name, b.state_key) AS display
  FROM keyed k JOIN beneficiaries b ON k.key = b.state_key WHERE k.has_state)
SELECT file_id, row_idx, display AS state, CAST(coalesce(TRY_CAST((CASE WHEN regexp_full_match(regexp_replace(replace(replace(coalesce(lg_count, ''), ',', ''), '-', '0'), '^[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{001C}-\x{001F}]+|[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{001C}-\x{001F}]+$', '', 'g'), '\+?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN coalesce(TRY_CAST(nullif(regexp_extract(regexp_replace(replace(replace(coalesce(lg_count, ''), ',', ''), '-', '0'), '^[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{001C}-\x{001F}]+|[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{001C}-\x{001F}]+$', '', 'g'), '^\+?([0-9]*)', 1), '') AS BIGINT), 0) WHEN regexp_full_match(regexp_replace(replace(replace(coalesce(lg_count, ''), ',', ''), '-', '0'), '^[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{001C}-\x{001F}]+|[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{001C}-\x{001F}]+$', '', 'g'), '\+?([0-9]+(\.[0-9]*)?|\.[0-9]+)[eE]\+?[0-9]+') THEN coalesce(TRY_CAST(trunc(TRY_CAST(regexp_replace(replace(replace(coalesce(lg_count, ''), ',', ''), '-', '0'), '^[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{001C}-\x{001F}]+|[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{001C}-\x{001F}]+$', '', 'g') AS DOUBLE)) AS BIGINT), 0) ELSE 0 END) AS INTEGER), 0) AS INTEGER) AS lg_count, (CASE WHEN regexp_full_match(regexp_replace(replace(replace(coalesce(statutory_allocation, ''), ',', ''), '-', '0'), '^[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{001C}-\x{001F}]+|[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{001C}-\x{001F}]+$', '', 'g'), '\+?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN coalesce(TRY_CAST(nullif(regexp_extract(regexp_replace(replace(replace(coalesce(statutory_allocation, ''), ',', ''), '-', '0'), '^[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{001C}-\x{001F}]+|[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{001C}-\x{001F}]+$', '', 'g'), '^\+?([0-9]*)', 1), '') AS BIGINT), 0) WHEN regexp_full_match(regexp_replace(replace(replace(coalesce(statutory_allocation, ''), ',', ''), '-', '0'), '^[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{001C}-\x{001F}]+|[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{001C}-\x{001F}]+$', '', 'g'), '\+?([0-9]+(\.[0-9]*)?|\.[0-9]+)[eE]\+?[0-9]+') THEN coalesce(TRY_CAST(trunc(TRY_CAST(regexp_replace(replace(replace(coalesce(statutory_allocation, ''), ',', ''), '-', '0'), '^[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{001C}-\x{001F}]+|[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{001C}-\x{001F}]+$', '', 'g') AS DOUBLE)) AS BIGINT), 0) ELSE 0 END) AS statutory_allocation, (CASE WHEN regexp_full_match(regexp_replace(replace(replace(coalesce(oil_derivation, ''), ',', ''), '-', '0'), '^[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{001C}-\x{001F}]+|[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{001C}-\x{001F}]+$', '', 'g'), '\+?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN coalesce(TRY_CAST(nullif(regexp_extract(regexp_replace(replace(replace(coalesce(oil_derivation, ''), ',', ''), '-', '0'), '^[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{001C}-\x{001F}]+|[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{001C}-\x{001F}]+$', '', 'g'), '^\+?([0-9]*)', 1), '') AS BIGINT), 0) WHEN regexp_full_match(regexp_replace(replace(replace(coalesce(oil_derivation, ''), ',', ''), '-', '0'), '^[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{001C}-\x{001F}]+|[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{001C}-\x{001F}]+$', '', 'g'), '\+?([0-9]+(\.[0-9]*)?|\.[0-9]+)[eE]\+?[0-9]+') THEN coalesce(TRY_CAST(trunc(TRY_CAST(regexp_replace(replace(replace(coalesce(oil_derivation, ''), ',', ''), '-', '0'), '^[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{001C}-\x{001F}]+|[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{001C}-\x{001F}]+$', '', 'g') AS DOUBLE)) AS BIGINT), 0) ELSE 0 END) AS oil_derivation, (CASE WHEN regexp_full_match(regexp_replace(replace(replace(coalesce(exchange_gain_difference, ''), ',', ''), '-', '0'), '^[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{001C}-\x{001F}]+|[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{001C}-\x{001F}]+$', '', 'g'), '\+?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN coalesce(TRY_CAST(nullif(regexp_extract(regexp_replace(replace(replace(coalesce(exchange_gain_difference, ''), ',', ''), '-', '0'), '^[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{001C}-\x{001F}]+|[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{001C}-\x{001F}]+$', '', 'g'), '^\+?([0-9]*)', 1), '') AS BIGINT), 0) WHEN regexp_full_match(regexp_replace(replace(replace(coalesce(exchange_gain_difference, ''), ',', ''), '-', '0'), '^[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{001C}-\x{001F}]+|[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{001C}-\x{001F}]+$', '', 'g'), '\+?([0-9]+(\.[0-9]*)?|\.[0-9]+)[eE]\+?[0-9]+') THEN coalesce(TRY_CAST(trunc(TRY_CAST(regexp_replace(replace(replace(coalesce(exchange_gain_difference, ''), ',', ''), '-', '0'), '^[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{001C}-\x{001F}]+|[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{001C}-\x{001F}]+$', '', 'g') AS DOUBLE)) AS BIGINT), 0) ELSE 0 END) AS exchange_gain_difference, (CASE WHEN regexp_full_match(regexp_replace(replace(replace(coalesce(total_ecology_fund, ''), ',', ''), '-', '0'), '^[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{001C}-\x{001F}]+|[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{001C}-\x{001F}]+$', '', 'g'), '\+?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN coalesce(TRY_CAST(nullif(regexp_extract(regexp_replace(replace(replace(coalesce(total_ecology_fund, ''), ',', ''), '-', '0'), '^[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{001C}-\x{001F}]+|[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{001C}-\x{001F}]+$', '', 'g'), '^\+?([0-9]*)', 1), '') AS BIGINT), 0) WHEN regexp_full_match(regexp_replace(replace(replace(coalesce(total_ecology_fund, ''), ',', ''), '-', '0'), '^[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{001C}-\x{001F}]+|[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{001C}-\x{001F}]+$', '', 'g'), '\+?([0-9]+(\.[0-9]*)?|\.[0-9]+)[eE]\+?[0-9]+') THEN coalesce(TRY_CAST(trunc(TRY_CAST(regexp_replace(replace(replace(coalesce(total_ecology_fund, ''), ',', ''), '-', '0'), '^[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{001C}-\x{001F}]+|[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{001C}-\x{001F}]+$', '', 'g') AS DOUBLE)) AS BIGINT), 0) ELSE 0 END) AS total_ecology_fund, (CASE WHEN regexp_full_match(regexp_replace(replace(replace(coalesce(gross_vat_allocation, ''), ',', ''), '-', '0'), '^[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{001C}-\x{001F}]+|[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{001C}-\x{001F}]+$', '', 'g'), '\+?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN coalesce(TRY_CAST(nullif(regexp_extract(regexp_replace(replace(replace(coalesce(gross_vat_allocation, ''), ',', ''), '-', '0'), '^[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{001C}-\x{001F}]+|[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{001C}-\x{001F}]+$', '', 'g'), '^\+?([0-9]*)', 1), '') AS BIGINT), 0) WHEN regexp_full_match(regexp_replace(replace(replace(coalesce(gross_vat_allocation, ''), ',', ''), '-', '0'), '^[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{001C}-\x{001F}]+|[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{001C}-\x{001F}]+$', '', 'g'), '\+?([0-9]+(\.[0-9]*)?|\.[0-9]+)[eE]\+?[0-9]+') THEN coalesce(TRY_CAST(trunc(TRY_CAST(regexp_replace(replace(replace(coalesce(gross_vat_allocation, ''), ',', ''), '-', '0'), '^[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{001C}-\x{001F}]+|[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{001C}-\x{001F}]+$', '', 'g') AS DOUBLE)) AS BIGINT), 0) ELSE 0 END) AS gross_vat_allocation, (CASE WHEN regexp_full_match(regexp_replace(replace(replace(coalesce(others_income, ''), ',', ''), '-', '0'), '^[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{001C}-\x{001F}]+|[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{001C}-\x{001F}]+$', '', 'g'), '\+?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN coalesce(TRY_CAST(nullif(regexp_extract(regexp_replace(replace(replace(coalesce(others_income, ''), ',', ''), '-', '0'), '^[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{001C}-\x{001F}]+|[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{001C}-\x{001F}]+$', '', 'g'), '^\+?([0-9]*)', 1), '') AS BIGINT), 0) WHEN regexp_full_match(regexp_replace(replace(replace(coalesce(others_income, ''), ',', ''), '-', '0'), '^[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{001C}-\x{001F}]+|[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{001C}-\x{001F}]+$', '', 'g'), '\+?([0-9]+(\.[0-9]*)?|\.[0-9]+)[eE]\+?[0-9]+') THEN coalesce(TRY_CAST(trunc(TRY_CAST(regexp_replace(replace(replace(coalesce(others_income, ''), ',', ''), '-', '0'), '^[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{001C}-\x{001F}]+|[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{001C}-\x{001F}]+$', '', 'g') AS DOUBLE)) AS BIGINT), 0) ELSE 0 END) AS others_income, (CASE WHEN regexp_full_match(regexp_replace(replace(replace(coalesce(total_gross_amount, ''), ',', ''), '-', '0'), '^[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{001C}-\x{001F}]+|[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{001C}-\x{001F}]+$', '', 'g'), '\+?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN coalesce(TRY_CAST(nullif(regexp_extract(regexp_replace(replace(replace(coalesce(total_gross_amount, ''), ',', ''), '-', '0'), '^[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{001C}-\x{001F}]+|[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{001C}-\x{001F}]+$', '', 'g'), '^\+?([0-9]*)', 1), '') AS BIGINT), 0) WHEN regexp_full_match(regexp_replace(replace(replace(coalesce(total_gross_amount, ''), ',', ''), '-', '0'), '^[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{001C}-\x{001F}]+|[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{001C}-\x{001F}]+$', '', 'g'), '\+?([0-9]+(\.[0-9]*)?|\.[0-9]+)[eE]\+?[0-9]+') THEN coalesce(TRY_CAST(trunc(TRY_CAST(regexp_replace(replace(replace(coalesce(total_gross_amount, ''), ',', ''), '-', '0'), '^[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{001C}-\x{001F}]+|[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{001C}-\x{001F}]+$', '', 'g') AS DOUBLE)) AS BIGINT), 0) ELSE 0 END) AS total_gross_amount FROM valid
