SELECT request_id, company_key, entity_current_legal_name FROM _company_tests WHERE name_ok
