SELECT registered_number FROM incoming_filings WHERE registered_number IS NOT NULL
EXCEPT SELECT company_id FROM seen_ids
