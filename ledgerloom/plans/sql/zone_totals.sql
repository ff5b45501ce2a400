-- Gross per zone and year; unmatched names under 'Unknown'.
SELECT coalesce(b.zone, 'Unknown') AS zone, h.year, CAST(sum(h.total_gross_amount) AS BIGINT) AS total,
       count(DISTINCT h.state) AS states, count(*) AS rows
FROM allocation_history h LEFT JOIN beneficiaries b ON h.state = b.display_name
GROUP BY coalesce(b.zone, 'Unknown'), h.year
