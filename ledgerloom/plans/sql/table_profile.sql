-- One-row profile of the fact table.
SELECT count(*) AS total_rows, min(disbursement_date) AS first_date, max(disbursement_date) AS last_date,
       count(DISTINCT state) AS distinct_states
FROM allocation_history
