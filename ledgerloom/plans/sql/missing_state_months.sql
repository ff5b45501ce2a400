-- Beneficiary-months without a row inside the loaded span.
WITH span AS (SELECT min(disbursement_date) AS lo, max(disbursement_date) AS hi FROM allocation_history),
     months AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS d FROM span),
     grid AS (SELECT b.display_name AS state, months.d AS disbursement_date FROM beneficiaries b, months)
SELECT g.state, g.disbursement_date FROM grid g
WHERE NOT EXISTS (SELECT 1 FROM allocation_history h WHERE h.state = g.state AND h.disbursement_date = g.disbursement_date)
