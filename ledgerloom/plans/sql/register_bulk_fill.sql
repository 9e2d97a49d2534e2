SELECT store_year, store_half, number_key AS registered_number, p.registered_number AS requested_id,
    entity_current_legal_name, company_type, company_status, incorporation_date, sic_codes,
    registered_office_postcode, registered_office_post_town, last_updated
FROM missing_ids JOIN _corrected_profiles p ON p.registered_number = to_padded(number_key)
WHERE key_form = 'digit' AND form = 'padded'
