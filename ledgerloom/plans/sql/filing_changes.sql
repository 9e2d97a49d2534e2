SELECT company_key, filing_date, filing_seq, current_assets, shareholder_funds,
    lag(filing_date) OVER in_time AS previous_date,
    (filing_date - previous_date)::INT AS gap_days,
    (current_assets - lag(current_assets) OVER in_time) / nullif(abs(lag(current_assets) OVER in_time), 0)
        AS assets_growth,
    shareholder_funds - lag(shareholder_funds) OVER in_time AS funds_change,
    (shareholder_funds < 0 AND lag(shareholder_funds) OVER in_time >= 0) IS TRUE AS turned_negative
FROM _last_versions
WINDOW in_time AS (PARTITION BY company_key ORDER BY filing_date)
