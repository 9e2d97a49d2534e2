-- One stored filing per company and date.
SELECT * FROM _keyed_filings
WHERE filing_date IS NOT NULL
QUALIFY filing_seq = max(filing_seq) OVER (PARTITION BY company_key, filing_date)
