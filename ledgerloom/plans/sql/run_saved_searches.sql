SELECT request_id,
    row_number() OVER (PARTITION BY request_id ORDER BY company_key, filing_seq)::INT AS result_no,
    company_key, filing_seq, c.entity_current_legal_name, company_status, filing_date, current_assets,
    count(*) OVER (PARTITION BY request_id) AS total_matches
FROM _company_tests c JOIN _keyed_filings USING (company_key)
ANTI JOIN _broken_limits USING (request_id, filing_seq)
WHERE all_ok AND (is_latest OR NOT latest_only)
QUALIFY result_no <= row_cap
