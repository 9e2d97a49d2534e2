-- Every filing beside its company's current entry, as search shows them.
SELECT company_key AS company_id, e.entity_current_legal_name, company_type, company_status, incorporation_date,
    sic_codes, filing_seq, filing_date, f.entity_current_legal_name AS filed_legal_name, run_code,
    tangible_fixed_assets, debtors, cash_bank_in_hand, current_assets, creditors_due_within_one_year,
    net_current_assets_liabilities, total_assets_less_current_liabilities,
    net_assets_liabilities_including_pension_asset_liability, called_up_share_capital, shareholder_funds,
    average_number_employees_during_period, creditors_due_after_one_year, profit_loss_account_reserve,
    turnover_gross_operating_revenue, profit_loss_for_period, is_latest
FROM _keyed_filings f JOIN unique_register e USING (company_key)
