SELECT request_id, company_key, sic_codes FROM _company_tests WHERE sic_ok
