-- Months further than 5 median absolute deviations from a beneficiary's median month.
WITH m AS (SELECT state, disbursement_date, CAST(sum(total_gross_amount) AS BIGINT) AS month_total
           FROM allocation_history GROUP BY 1, 2),
     med AS (SELECT state, quantile_cont(CAST(month_total AS DOUBLE), 0.5) AS med FROM m GROUP BY state),
     dev AS (SELECT m.*, med.med, abs(month_total - med.med) AS dev FROM m JOIN med USING (state)),
     mad AS (SELECT state, quantile_cont(dev, 0.5) AS mad FROM dev GROUP BY state)
SELECT dev.state, disbursement_date, month_total, med, mad, dev / mad AS score
FROM dev JOIN mad USING (state) WHERE mad > 0 AND dev > 5 * mad
