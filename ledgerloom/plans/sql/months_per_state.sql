-- Rows per beneficiary.
SELECT state, count(*) AS months_of_data FROM allocation_history GROUP BY state
