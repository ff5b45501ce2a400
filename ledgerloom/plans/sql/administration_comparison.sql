-- Total, months in office, average per month and rows per administration.
SELECT president, CAST(sum(total_gross_amount) AS BIGINT) AS total, count(DISTINCT disbursement_date) AS months,
       CAST(sum(total_gross_amount) AS DOUBLE) / count(DISTINCT disbursement_date) AS per_month, count(*) AS rows
FROM allocation_history GROUP BY president
