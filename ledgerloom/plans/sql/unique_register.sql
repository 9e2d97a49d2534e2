SELECT * EXCLUDE (officers, store_year, store_half) FROM _entries
QUALIFY row_number() OVER (PARTITION BY company_key ORDER BY last_updated DESC NULLS LAST, entry_seq DESC) = 1
