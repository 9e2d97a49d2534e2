SELECT company_key, origin, source_seq, filing_date, entity_current_legal_name, current_assets, shareholder_funds
FROM _merge_rows
WHERE company_key IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY company_key ORDER BY filing_date DESC NULLS LAST, origin, source_seq DESC
) = 1
