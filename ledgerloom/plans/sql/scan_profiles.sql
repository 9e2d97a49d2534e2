SELECT requested_id AS registered_number,
    body_text ->> 'company_name' AS entity_current_legal_name,
    body_text ->> 'type' AS company_type,
    body_text ->> 'company_status' AS company_status,
    to_day(founded) AS incorporation_date,
    if(json_type(body_text, 'sic_codes') = 'VARCHAR', [body_text ->> 'sic_codes'], body_text ->> '$.sic_codes[*]')
        AS sic_codes,
    body_text ->> '$.registered_office_address.postal_code' AS registered_office_postcode,
    body_text ->> '$.registered_office_address.locality' AS registered_office_post_town,
    fetched_at AS last_updated
FROM (SELECT *, body_text ->> 'date_of_creation' AS founded FROM _latest_answers WHERE endpoint = 'profile')
