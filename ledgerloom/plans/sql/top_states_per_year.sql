-- Five largest beneficiaries per year.
WITH t AS (SELECT year, state, CAST(sum(total_gross_amount) AS BIGINT) AS total FROM allocation_history GROUP BY 1, 2),
     r AS (SELECT *, row_number() OVER (PARTITION BY year ORDER BY total DESC, state) AS rank FROM t)
SELECT year, CAST(rank AS INTEGER) AS rank, state, total FROM r WHERE rank <= 5
