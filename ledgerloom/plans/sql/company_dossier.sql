WITH older_names AS (
    SELECT company_key, list_sort(list(DISTINCT e.entity_current_legal_name)) AS other_names
    FROM _entries e JOIN unique_register u USING (company_key)
    WHERE e.entity_current_legal_name IS NOT NULL
        AND e.entity_current_legal_name IS DISTINCT FROM u.entity_current_legal_name
    GROUP BY ALL
), boards AS (
    SELECT company_key, list_sort(list(DISTINCT officer)) AS all_officers
    FROM (SELECT company_key, unnest(officers) AS officer FROM _entries)
    WHERE NOT is_blank(officer)
    GROUP BY ALL
), histories AS (
    SELECT company_key,
        list(struct_pack(filing_date, current_assets, shareholder_funds) ORDER BY filing_date DESC) AS accounts
    FROM _last_versions
    GROUP BY ALL
)
SELECT company_key, entry_seq IS NOT NULL AS registered, entity_current_legal_name, company_status,
    coalesce(other_names, []) AS other_names, coalesce(all_officers, []) AS all_officers,
    coalesce(accounts, []) AS accounts, coalesce(filing_count, 0) AS filing_count
FROM unique_register
FULL JOIN (SELECT company_key, count(*) AS filing_count FROM _keyed_filings GROUP BY ALL) USING (company_key)
LEFT JOIN older_names USING (company_key)
LEFT JOIN boards USING (company_key)
LEFT JOIN histories USING (company_key)
