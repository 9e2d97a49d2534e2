SELECT store_year, store_half, to_canonical(number) AS canonical_number,
    first(number ORDER BY source = 'company_id', filing_seq) AS first_spelling,
    count(DISTINCT filing_seq) AS filing_count
FROM filings UNPIVOT (number FOR source IN (registered_number, company_id))
WHERE canonical_number IS NOT NULL
GROUP BY ALL
