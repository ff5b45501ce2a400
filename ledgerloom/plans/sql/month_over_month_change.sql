-- Change from each beneficiary's previous loaded month.
WITH m AS (SELECT state, disbursement_date, CAST(sum(total_gross_amount) AS BIGINT) AS month_total
           FROM allocation_history GROUP BY 1, 2),
     l AS (SELECT *, lag(disbursement_date) OVER w AS prev_date, lag(month_total) OVER w AS prev_total
           FROM m WINDOW w AS (PARTITION BY state ORDER BY disbursement_date))
SELECT state, disbursement_date, month_total, prev_date, month_total - prev_total AS change,
       CASE WHEN prev_total <> 0 THEN CAST(month_total - prev_total AS DOUBLE) / prev_total END AS pct
FROM l
