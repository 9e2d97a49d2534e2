-- The stored filings with their company key and dates.
SELECT *,
    coalesce(to_digit_key(registered_number), to_digit_key(company_id)) AS company_key,
    coalesce(to_day(balance_sheet_date), to_day(period_end)) AS key_date,
    coalesce(to_day(balance_sheet_date), to_day(period_end), to_day(report_date)) AS filing_date
FROM filings
