-- Whether each company passes each group of a saved search's conditions; null where the group is not set.
SELECT r.*, e.*,
    CASE WHEN name_part IS NOT NULL
        THEN coalesce(lower(entity_current_legal_name) LIKE '%' || lower(name_part) || '%', false)
    END AS name_ok,
    CASE WHEN len(tokens) > 0 OR wanted_section IS NOT NULL THEN coalesce(
        (len(tokens) = 0 OR list_has_any(tokens, codes))
        AND (wanted_section IS NULL OR list_contains(sections, wanted_section)), false)
    END AS sic_ok,
    CASE WHEN coalesce(wanted_type, wanted_status, date_from, date_to) IS NOT NULL THEN coalesce(
        (wanted_type IS NULL OR company_type = wanted_type)
        AND (wanted_status IS NULL OR company_status = wanted_status)
        AND (date_from IS NULL OR incorporation_date >= try_cast(date_from AS DATE))
        AND (date_to IS NULL OR incorporation_date <= try_cast(date_to AS DATE)), false)
    END AS attributes_ok,
    (name_ok AND sic_ok AND attributes_ok AND e.company_key = wanted_key) IS NOT FALSE AS all_ok
FROM _requests r, unique_register e
LEFT JOIN (SELECT company_key, list(sic_code) AS codes, list(sic_section) AS sections FROM sic_sections GROUP BY ALL)
    USING (company_key)
