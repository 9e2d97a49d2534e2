WITH yearly AS (
    SELECT f.*, year(filing_date)::INT AS account_year, coalesce(sic_section, 'unknown') AS section
    FROM _last_versions f LEFT JOIN sic_sections s ON s.company_key = f.company_key AND is_main
    QUALIFY filing_date = max(filing_date) OVER (PARTITION BY f.company_key, account_year)
)
SELECT account_year, coalesce(section, 'all') AS sic_section, count(*) AS company_count,
    count(*) FILTER (shareholder_funds < 0) AS negative_funds,
    sum(current_assets) AS total_current_assets, sum(cash_bank_in_hand) AS total_cash,
    median(current_assets) AS median_current_assets
FROM yearly
GROUP BY account_year, ROLLUP (section)
