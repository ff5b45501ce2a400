-- Rows whose reported total is more than 5 away from the sum of components.
SELECT state, disbursement_date, source_file, total_gross_amount,
       statutory_allocation + oil_derivation + exchange_gain_difference + total_ecology_fund
         + gross_vat_allocation + others_income AS components,
       total_gross_amount - (statutory_allocation + oil_derivation + exchange_gain_difference + total_ecology_fund
         + gross_vat_allocation + others_income) AS gap
FROM allocation_history
WHERE abs(total_gross_amount - (statutory_allocation + oil_derivation + exchange_gain_difference
      + total_ecology_fund + gross_vat_allocation + others_income)) > 5
