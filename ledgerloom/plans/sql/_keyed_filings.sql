-- The stored filings that have a company key, each company's latest marked.
SELECT *,
    row_number() OVER (PARTITION BY company_key ORDER BY filing_date DESC NULLS LAST, filing_seq DESC) = 1
        AS is_latest
FROM _filings
WHERE company_key IS NOT NULL
