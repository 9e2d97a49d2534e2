SELECT request_id, filing_seq, company_key, found.registered_number, filing_date, current_assets,
    entity_current_legal_name, company_status
FROM search_by_number AS found LEFT JOIN unique_register USING (company_key)
