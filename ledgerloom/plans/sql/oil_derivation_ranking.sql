-- Beneficiaries ranked by oil derivation, with its share of gross.
WITH t AS (SELECT state, CAST(sum(oil_derivation) AS BIGINT) AS oil_total,
                  CAST(sum(total_gross_amount) AS BIGINT) AS gross_total
           FROM allocation_history GROUP BY state)
SELECT state, oil_total, gross_total,
       CASE WHEN gross_total <> 0 THEN CAST(oil_total AS DOUBLE) / gross_total END AS share,
       CAST(rank() OVER (ORDER BY oil_total DESC) AS INTEGER) AS rank
FROM t WHERE oil_total > 0
