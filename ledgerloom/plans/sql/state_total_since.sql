-- Gross since May 2015 for the beneficiary listed first by key.
WITH s AS (SELECT display_name AS name FROM beneficiaries ORDER BY state_key LIMIT 1)
SELECT s.name AS state, coalesce(CAST(sum(h.total_gross_amount) AS BIGINT), 0) AS total,
       count(DISTINCT h.disbursement_date) AS months
FROM s LEFT JOIN allocation_history h
  ON upper(trim(h.state)) = upper(trim(s.name)) AND h.disbursement_date >= DATE '2015-05-01'
GROUP BY s.name
