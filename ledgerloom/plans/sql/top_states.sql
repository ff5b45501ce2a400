-- Five largest gross sums, ties by name.
WITH t AS (SELECT state, CAST(sum(total_gross_amount) AS BIGINT) AS total FROM allocation_history GROUP BY state)
SELECT CAST(row_number() OVER (ORDER BY total DESC, state ASC) AS INTEGER) AS rank, state,
       format('{:,}', total) AS total_allocation_naira
FROM t ORDER BY total DESC, state ASC LIMIT 5
