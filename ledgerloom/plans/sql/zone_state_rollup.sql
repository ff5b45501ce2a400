-- Gross by year, zone and beneficiary with zone, year and grand subtotals.
WITH z AS (SELECT h.year, coalesce(b.zone, 'Unknown') AS zone, h.state, h.total_gross_amount
           FROM allocation_history h LEFT JOIN beneficiaries b ON h.state = b.display_name)
SELECT 'state' AS level, year, zone, state, CAST(sum(total_gross_amount) AS BIGINT) AS total FROM z GROUP BY year, zone, state
UNION ALL SELECT 'zone', year, zone, NULL, CAST(sum(total_gross_amount) AS BIGINT) FROM z GROUP BY year, zone
UNION ALL SELECT 'year', year, NULL, NULL, CAST(sum(total_gross_amount) AS BIGINT) FROM z GROUP BY year
UNION ALL SELECT 'all', NULL, NULL, NULL, CAST(sum(total_gross_amount) AS BIGINT) FROM z
