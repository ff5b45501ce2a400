-- Gross per local government area, row by row.
SELECT state, disbursement_date, lg_count, total_gross_amount,
       CASE WHEN lg_count <> 0 THEN CAST(total_gross_amount AS DOUBLE) / lg_count END AS per_lga
FROM allocation_history
