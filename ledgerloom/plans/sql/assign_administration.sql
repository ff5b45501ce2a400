-- Administration in office for each month of 2012-2026.
WITH months AS (SELECT CAST(unnest(generate_series(DATE '2012-01-01', DATE '2026-12-01', INTERVAL 1 MONTH)) AS DATE) AS d)
SELECT m.d AS disbursement_date, a.admin_name
FROM months m LEFT JOIN administrations a
  ON (a.start_month IS NULL OR a.start_month <= m.d) AND (a.end_month IS NULL OR m.d < a.end_month)
