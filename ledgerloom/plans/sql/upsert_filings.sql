SELECT store_year, store_half, registered_number, key_date, origin, source_seq, run_code,
    entity_current_legal_name,
    tangible_fixed_assets, debtors, cash_bank_in_hand, current_assets, creditors_due_within_one_year,
    net_current_assets_liabilities, total_assets_less_current_liabilities,
    net_assets_liabilities_including_pension_asset_liability, called_up_share_capital, shareholder_funds
FROM _merge_rows
WHERE origin = 'stored' OR NOT is_blank(registered_number)
QUALIFY bool_or(origin = 'incoming') OVER (PARTITION BY store_year, store_half)
    AND row_number() OVER (
        PARTITION BY store_year, store_half, registered_number, key_date ORDER BY origin, source_seq DESC
    ) = 1
