-- The saved searches, with null or an empty list for every field that is not set.
SELECT request_id, latest_only, row_cap,
    nullif(trimmed(name_text), '') AS name_part,
    if(is_blank(number_text), NULL, coalesce(to_digit_key(number_text), 'no key')) AS wanted_key,
    coalesce(regexp_extract_all(sic_text, '[^,;\pZ\t-\r\x85]+'), []) AS tokens,
    if(is_blank(sic_section), NULL, nullif(sic_section, '(any)')) AS wanted_section,
    if(is_blank(company_type), NULL, nullif(company_type, '(any)')) AS wanted_type,
    if(is_blank(company_status), NULL, nullif(company_status, '(any)')) AS wanted_status,
    if(regexp_full_match(date_from, '\d{4}-\d\d-\d\d'), date_from, NULL) AS date_from,
    if(regexp_full_match(date_to, '\d{4}-\d\d-\d\d'), date_to, NULL) AS date_to
FROM search_requests
