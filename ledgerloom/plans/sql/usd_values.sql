-- Monthly gross per beneficiary in US dollars.
WITH m AS (SELECT state, disbursement_date, CAST(sum(total_gross_amount) AS BIGINT) AS nominal
           FROM allocation_history GROUP BY state, disbursement_date)
SELECT m.state, m.disbursement_date, m.nominal,
       CASE WHEN r.usd_rate IS NOT NULL AND r.usd_rate <> 0 THEN CAST(m.nominal AS DOUBLE) / r.usd_rate END AS usd
FROM m LEFT JOIN monthly_rates r ON r.month_start = m.disbursement_date
