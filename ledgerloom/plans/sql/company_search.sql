SELECT * EXCLUDE (is_latest) FROM _pairs
WHERE is_latest AND company_status = 'active' AND current_assets >= 100000
    AND company_id IN (SELECT company_key FROM sic_sections WHERE sic_section = 'C')
