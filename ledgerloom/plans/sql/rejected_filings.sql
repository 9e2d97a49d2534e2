SELECT DISTINCT arrival_seq, if(parse_error IS NULL, 'no_number', 'parse_error') AS reject_reason,
    parse_error, company_id, run_code, zip_url
FROM incoming_filings
WHERE is_blank(registered_number)
