SELECT filing_seq, f.company_key, filing_date, entry_seq, e.entity_current_legal_name, company_status,
    (filing_date - to_utc_day(last_updated))::INT AS entry_age_days
FROM _keyed_filings f
LEFT JOIN _entries e ON e.company_key = f.company_key AND to_utc_day(last_updated) <= filing_date
WHERE filing_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY filing_seq ORDER BY last_updated DESC, entry_seq DESC) = 1
