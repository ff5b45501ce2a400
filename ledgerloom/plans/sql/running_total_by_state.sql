-- Cumulative gross per beneficiary over its months.
WITH m AS (SELECT state, disbursement_date, CAST(sum(total_gross_amount) AS BIGINT) AS month_total
           FROM allocation_history GROUP BY state, disbursement_date)
SELECT state, disbursement_date, month_total,
       CAST(sum(month_total) OVER (PARTITION BY state ORDER BY disbursement_date
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_total
FROM m
