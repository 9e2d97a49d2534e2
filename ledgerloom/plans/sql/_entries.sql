-- The register entries that have a company key, older columns folded in.
SELECT
    coalesce(to_digit_key(registered_number), to_digit_key(companynumber), to_digit_key(company_number))
        AS company_key,
    entry_seq,
    coalesce(entity_current_legal_name, company_name) AS entity_current_legal_name,
    coalesce(company_type, companycategory) AS company_type,
    coalesce(company_status, companystatus) AS company_status,
    to_day(founded) AS incorporation_date,
    sic_codes,
    registered_office_postcode,
    coalesce(registered_office_post_town, registered_office_locality) AS registered_office_post_town,
    last_updated, officers, store_year, store_half
FROM (SELECT *, coalesce(incorporation_date, incorporationdate, date_of_creation) AS founded FROM company_register)
WHERE company_key IS NOT NULL
