SELECT filing_seq, store_year, store_half, registered_number,
    to_day(balance_sheet_date) AS balance_sheet_date, to_day(period_end) AS period_end,
    current_assets, turnover_gross_operating_revenue, profit_loss_for_period
FROM filings
WHERE store_year || store_half IN ('2023H2', '2024H1', '2024H2', '2025H1')
