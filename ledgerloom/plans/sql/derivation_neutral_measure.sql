-- Statutory plus VAT per beneficiary and year.
SELECT state, year, CAST(sum(statutory_allocation + gross_vat_allocation) AS BIGINT) AS neutral_total,
       CAST(sum(total_gross_amount) AS BIGINT) AS gross_total
FROM allocation_history GROUP BY state, year
