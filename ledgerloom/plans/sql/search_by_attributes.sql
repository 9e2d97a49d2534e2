SELECT request_id, company_key, company_type, company_status, incorporation_date
FROM _company_tests
WHERE attributes_ok
