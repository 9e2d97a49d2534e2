SELECT request_id, filing_seq, company_key
FROM _requests JOIN _keyed_filings ON is_latest OR NOT latest_only
ANTI JOIN _broken_limits USING (request_id, filing_seq)
WHERE request_id IN (SELECT request_id FROM _limits)
