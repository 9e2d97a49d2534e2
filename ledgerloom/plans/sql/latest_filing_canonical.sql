SELECT coalesce(to_canonical(registered_number), to_canonical(company_id)) AS company_key,
    filing_seq, filing_date, run_code, entity_current_legal_name,
    tangible_fixed_assets, debtors, cash_bank_in_hand, current_assets, creditors_due_within_one_year,
    net_current_assets_liabilities, total_assets_less_current_liabilities,
    net_assets_liabilities_including_pension_asset_liability, called_up_share_capital, shareholder_funds
FROM (SELECT * EXCLUDE (company_key) FROM _filings)
WHERE company_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY company_key ORDER BY filing_date DESC NULLS LAST, filing_seq DESC) = 1
