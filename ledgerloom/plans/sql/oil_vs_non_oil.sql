-- Monthly gross of oil-producing, marginal and other beneficiaries.
SELECT CASE WHEN b.oil_producing = 'Yes' THEN 'oil' WHEN b.oil_producing = 'Marginal' THEN 'marginal' ELSE 'other' END AS segment,
       h.disbursement_date, CAST(sum(h.total_gross_amount) AS BIGINT) AS total,
       CAST(sum(h.oil_derivation) AS BIGINT) AS oil, count(DISTINCT h.state) AS states
FROM allocation_history h LEFT JOIN beneficiaries b ON h.state = b.display_name
GROUP BY 1, 2
