-- Months loaded, rows and gross sum per year.
SELECT year, count(DISTINCT month_number) AS months_loaded, count(*) AS total_rows,
       CAST(sum(total_gross_amount) AS BIGINT) AS total_allocated_naira
FROM allocation_history GROUP BY year
