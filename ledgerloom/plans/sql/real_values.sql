-- Monthly gross per beneficiary in prices of January 2012.
WITH m AS (SELECT state, disbursement_date, CAST(sum(total_gross_amount) AS BIGINT) AS nominal
           FROM allocation_history GROUP BY state, disbursement_date),
     b AS (SELECT max(price_index) AS base_index FROM monthly_rates WHERE month_start = DATE '2012-01-01')
SELECT m.state, m.disbursement_date, m.nominal,
       CASE WHEN r.price_index IS NOT NULL AND b.base_index IS NOT NULL AND r.price_index <> 0
            THEN CAST(m.nominal AS DOUBLE) * b.base_index / r.price_index END AS real
FROM m LEFT JOIN monthly_rates r ON r.month_start = m.disbursement_date, b
