-- Exact interpolated quartiles of monthly sums per beneficiary.
WITH m AS (SELECT state, disbursement_date, sum(total_gross_amount) AS t FROM allocation_history GROUP BY 1, 2)
SELECT state, count(*) AS months, quantile_cont(CAST(t AS DOUBLE), 0.25) AS p25,
       quantile_cont(CAST(t AS DOUBLE), 0.5) AS median, quantile_cont(CAST(t AS DOUBLE), 0.75) AS p75
FROM m GROUP BY state
