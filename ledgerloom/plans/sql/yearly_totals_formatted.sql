-- Yearly totals with the gross sum written with thousands separators.
SELECT year, count(DISTINCT month_number) AS months_loaded, count(*) AS total_rows,
       format('{:,}', CAST(sum(total_gross_amount) AS BIGINT)) AS total_allocated_naira
FROM allocation_history GROUP BY year
