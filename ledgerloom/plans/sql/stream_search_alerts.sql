SELECT DISTINCT request_id, arrival_seq, company_key, c.entity_current_legal_name, filing_date
FROM _company_tests c JOIN _incoming USING (company_key)
ANTI JOIN _broken_limits USING (request_id, arrival_seq)
WHERE all_ok
