-- Fact rows whose local-government count differs from the reference table.
SELECT h.state, h.disbursement_date, h.source_file, min(h.lg_count) AS reported, min(b.lga_count) AS expected
FROM allocation_history h JOIN beneficiaries b ON h.state = b.display_name
WHERE h.lg_count <> b.lga_count
GROUP BY h.state, h.disbursement_date, h.source_file
