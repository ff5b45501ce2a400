-- Gross per beneficiary and April-based fiscal year.
SELECT state, CAST(CASE WHEN month_number >= 4 THEN year ELSE year - 1 END AS INTEGER) AS fiscal_year,
       CAST(sum(total_gross_amount) AS BIGINT) AS total, count(DISTINCT disbursement_date) AS months
FROM allocation_history GROUP BY 1, 2
