-- Distinct beneficiary names as written.
SELECT DISTINCT state FROM allocation_history
