-- Beneficiary-months with more than one row.
SELECT state, disbursement_date, count(*) AS n_rows, count(DISTINCT source_file) AS n_files,
       list_sort(list_distinct(list(source_file))) AS files,
       min(total_gross_amount) <> max(total_gross_amount) AS differ
FROM allocation_history GROUP BY state, disbursement_date HAVING count(*) >= 2
