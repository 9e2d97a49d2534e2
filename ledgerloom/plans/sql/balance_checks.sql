SELECT * FROM (
    SELECT filing_seq, 'net_current' AS check_name, registered_number,
        net_current_assets_liabilities AS reported_amount,
        current_assets - creditors_due_within_one_year AS expected_amount
    FROM filings
    UNION ALL
    SELECT filing_seq, 'total_assets', registered_number,
        total_assets_less_current_liabilities, tangible_fixed_assets + net_current_assets_liabilities
    FROM filings
    UNION ALL
    SELECT filing_seq, 'funds', registered_number,
        shareholder_funds, net_assets_liabilities_including_pension_asset_liability
    FROM filings
)
WHERE abs(reported_amount - expected_amount) > 1
