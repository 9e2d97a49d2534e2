SELECT sic_section,
    row_number() OVER (PARTITION BY sic_section ORDER BY shareholder_funds DESC, company_key)::INT AS size_rank,
    company_key, e.entity_current_legal_name, filing_date, shareholder_funds,
    count(*) OVER (PARTITION BY sic_section) AS section_companies
FROM unique_register e
JOIN latest_filing USING (company_key)
JOIN (SELECT DISTINCT company_key, sic_section FROM sic_sections) USING (company_key)
WHERE lower(company_status) = 'active' AND shareholder_funds IS NOT NULL AND sic_section IS NOT NULL
QUALIFY size_rank <= 50
