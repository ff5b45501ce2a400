-- Gross and rows for every grouping of administration and zone.
WITH z AS (SELECT h.president, coalesce(b.zone, 'Unknown') AS zone, h.total_gross_amount
           FROM allocation_history h LEFT JOIN beneficiaries b ON h.state = b.display_name)
SELECT 0 AS grouping_id, president, zone, CAST(sum(total_gross_amount) AS BIGINT) AS total, count(*) AS rows FROM z GROUP BY president, zone
UNION ALL SELECT 1, president, NULL, CAST(sum(total_gross_amount) AS BIGINT), count(*) FROM z GROUP BY president
UNION ALL SELECT 2, NULL, zone, CAST(sum(total_gross_amount) AS BIGINT), count(*) FROM z GROUP BY zone
UNION ALL SELECT 3, NULL, NULL, CAST(sum(total_gross_amount) AS BIGINT), count(*) FROM z
