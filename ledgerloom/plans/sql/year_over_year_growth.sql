-- Annual gross and growth over the previous calendar year.
WITH t AS (SELECT state, year, CAST(sum(total_gross_amount) AS BIGINT) AS total FROM allocation_history GROUP BY 1, 2)
SELECT a.state, a.year, a.total, p.total AS prev_total,
       CASE WHEN p.total IS NOT NULL AND p.total <> 0 THEN CAST(a.total AS DOUBLE) / p.total - 1 END AS growth
FROM t a LEFT JOIN t p ON p.state = a.state AND p.year = a.year - 1
