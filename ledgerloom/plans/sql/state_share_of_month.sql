-- Each beneficiary's share of the month's total.
WITH s AS (SELECT state, disbursement_date, CAST(sum(total_gross_amount) AS BIGINT) AS state_total
           FROM allocation_history GROUP BY 1, 2),
     m AS (SELECT disbursement_date, CAST(sum(state_total) AS BIGINT) AS month_total FROM s GROUP BY 1)
SELECT s.state, s.disbursement_date, s.state_total, m.month_total,
       CASE WHEN m.month_total <> 0 THEN CAST(s.state_total AS DOUBLE) / m.month_total END AS share
FROM s JOIN m USING (disbursement_date)
