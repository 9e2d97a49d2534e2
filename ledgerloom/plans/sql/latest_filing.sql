SELECT company_key, filing_seq, filing_date, run_code, entity_current_legal_name,
    tangible_fixed_assets, debtors, cash_bank_in_hand, current_assets, creditors_due_within_one_year,
    net_current_assets_liabilities, total_assets_less_current_liabilities,
    net_assets_liabilities_including_pension_asset_liability, called_up_share_capital, shareholder_funds
FROM _keyed_filings
WHERE is_latest
