-- Every searchable amount of every stored and incoming filing, nulls included.
SELECT filing_seq, arrival_seq, amount_name, amount
FROM (SELECT * FROM filings UNION ALL BY NAME SELECT DISTINCT * FROM incoming_filings)
UNPIVOT INCLUDE NULLS (amount FOR amount_name IN (
    tangible_fixed_assets, debtors, cash_bank_in_hand, current_assets, creditors_due_within_one_year,
    net_current_assets_liabilities, total_assets_less_current_liabilities,
    net_assets_liabilities_including_pension_asset_liability, called_up_share_capital, shareholder_funds,
    average_number_employees_during_period, creditors_due_after_one_year, profit_loss_account_reserve,
    turnover_gross_operating_revenue, profit_loss_for_period
))
