-- Every row with its position in delivered order.
SELECT row_number() OVER (ORDER BY disbursement_date, state, source_file, total_gross_amount) AS position,
       state, disbursement_date, source_file, total_gross_amount
FROM allocation_history
