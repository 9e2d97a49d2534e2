WITH fetched AS (
    SELECT *, to_utc_day(last_updated) AS fetched_on FROM scan_profiles
), together AS (
    SELECT *, 'stored' AS origin FROM company_register
    UNION ALL BY NAME
    SELECT *, 'incoming' AS origin, year(fetched_on)::INT AS store_year, to_half(fetched_on) AS store_half
    FROM fetched
)
SELECT store_year, store_half, registered_number, origin, entry_seq, entity_current_legal_name, company_type,
    company_status, sic_codes, officers, registered_office_postcode, last_updated
FROM together
QUALIFY bool_or(origin = 'incoming') OVER (PARTITION BY store_year, store_half)
    AND row_number() OVER (PARTITION BY store_year, store_half, registered_number ORDER BY origin, entry_seq DESC) = 1
