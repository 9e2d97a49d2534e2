SELECT request_id, filing_seq, company_key, registered_number, filing_date, current_assets
FROM _requests JOIN _keyed_filings ON company_key = wanted_key
WHERE is_latest OR NOT latest_only
