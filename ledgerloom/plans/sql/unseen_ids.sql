SELECT registered_number, count(*) AS filing_count, min(filing_seq) AS first_filing_seq
FROM scan_half_years
WHERE registered_number IS NOT NULL AND registered_number NOT IN (SELECT company_id FROM seen_ids)
GROUP BY ALL
