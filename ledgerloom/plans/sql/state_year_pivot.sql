-- Beneficiaries by calendar year, each cell the year's gross.
SELECT state,
       CAST(sum(total_gross_amount) FILTER (WHERE year = 2012) AS BIGINT) AS y2012,
       CAST(sum(total_gross_amount) FILTER (WHERE year = 2013) AS BIGINT) AS y2013,
       CAST(sum(total_gross_amount) FILTER (WHERE year = 2014) AS BIGINT) AS y2014,
       CAST(sum(total_gross_amount) FILTER (WHERE year = 2015) AS BIGINT) AS y2015,
       CAST(sum(total_gross_amount) FILTER (WHERE year = 2016) AS BIGINT) AS y2016,
       CAST(sum(total_gross_amount) FILTER (WHERE year = 2017) AS BIGINT) AS y2017,
       CAST(sum(total_gross_amount) FILTER (WHERE year = 2018) AS BIGINT) AS y2018,
       CAST(sum(total_gross_amount) FILTER (WHERE year = 2019) AS BIGINT) AS y2019,
       CAST(sum(total_gross_amount) FILTER (WHERE year = 2020) AS BIGINT) AS y2020,
       CAST(sum(total_gross_amount) FILTER (WHERE year = 2021) AS BIGINT) AS y2021,
       CAST(sum(total_gross_amount) FILTER (WHERE year = 2022) AS BIGINT) AS y2022,
       CAST(sum(total_gross_amount) FILTER (WHERE year = 2023) AS BIGINT) AS y2023,
       CAST(sum(total_gross_amount) FILTER (WHERE year = 2024) AS BIGINT) AS y2024,
       CAST(sum(total_gross_amount) FILTER (WHERE year = 2025) AS BIGINT) AS y2025,
       CAST(sum(total_gross_amount) FILTER (WHERE year = 2026) AS BIGINT) AS y2026,
       CAST(sum(total_gross_amount) AS BIGINT) AS total
FROM allocation_history GROUP BY state
