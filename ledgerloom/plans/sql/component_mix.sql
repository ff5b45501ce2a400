-- Shares of the six revenue components in each beneficiary's allocation.
WITH s AS (SELECT state, sum(statutory_allocation) AS a, sum(oil_derivation) AS b, sum(exchange_gain_difference) AS c,
                  sum(total_ecology_fund) AS d, sum(gross_vat_allocation) AS e, sum(others_income) AS f
           FROM allocation_history GROUP BY state)
SELECT state, CAST(a + b + c + d + e + f AS BIGINT) AS base,
       CASE WHEN a + b + c + d + e + f <> 0 THEN CAST(a AS DOUBLE) / (a + b + c + d + e + f) END AS statutory_share,
       CASE WHEN a + b + c + d + e + f <> 0 THEN CAST(b AS DOUBLE) / (a + b + c + d + e + f) END AS oil_share,
       CASE WHEN a + b + c + d + e + f <> 0 THEN CAST(c AS DOUBLE) / (a + b + c + d + e + f) END AS exchange_gain_share,
       CASE WHEN a + b + c + d + e + f <> 0 THEN CAST(d AS DOUBLE) / (a + b + c + d + e + f) END AS ecology_share,
       CASE WHEN a + b + c + d + e + f <> 0 THEN CAST(e AS DOUBLE) / (a + b + c + d + e + f) END AS vat_share,
       CASE WHEN a + b + c + d + e + f <> 0 THEN CAST(f AS DOUBLE) / (a + b + c + d + e + f) END AS others_share
FROM s
