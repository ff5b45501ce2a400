-- Five largest average monthly allocations per administration.
WITH t AS (SELECT president, state, CAST(sum(total_gross_amount) AS BIGINT) AS total,
                  count(DISTINCT disbursement_date) AS months
           FROM allocation_history GROUP BY 1, 2),
     r AS (SELECT *, CAST(total AS DOUBLE) / months AS per_month,
                  row_number() OVER (PARTITION BY president ORDER BY CAST(total AS DOUBLE) / months DESC, state) AS rank
           FROM t)
SELECT president, CAST(rank AS INTEGER) AS rank, state, total, per_month FROM r WHERE rank <= 5
