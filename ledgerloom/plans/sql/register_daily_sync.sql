SELECT registered_number, 2025 AS store_year, 'H1' AS store_half,
    entity_current_legal_name, company_type, company_status, incorporation_date, sic_codes,
    registered_office_postcode, registered_office_post_town, coalesce(officers, []) AS officers, last_updated
FROM unseen_ids JOIN _corrected_profiles USING (registered_number)
LEFT JOIN collect_officers ON requested_id = registered_number
WHERE form = 'exact'
