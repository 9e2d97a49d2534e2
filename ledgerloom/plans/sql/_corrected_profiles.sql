-- Each profile after its search hit, once for each way of comparing company numbers.
WITH items AS (
    SELECT requested_id, unnest(items) AS item, generate_subscripts(items, 1)::INT AS hit_position
    FROM (SELECT *, json_extract(body_text, '$.items[*]') AS items FROM _latest_answers WHERE endpoint = 'search')
), numbered AS (
    SELECT *, item ->> 'company_number' AS number FROM items
), hits AS (
    SELECT * FROM (
        SELECT 'canonical' AS form, * FROM numbered WHERE to_canonical(number) = to_canonical(requested_id)
        UNION ALL SELECT 'padded', * FROM numbered WHERE to_padded(number) = requested_id
        UNION ALL SELECT 'exact', * FROM numbered WHERE number = requested_id
    )
    QUALIFY hit_position = min(hit_position) OVER (PARTITION BY form, requested_id)
)
SELECT p.form, registered_number, hit_position, entity_current_legal_name, company_type,
    coalesce(nullif(item ->> 'company_status', ''), company_status) AS company_status,
    incorporation_date,
    coalesce(nullif(item ->> '$.sic_codes[*]', []), sic_codes) AS sic_codes,
    coalesce(nullif(item ->> '$.registered_office_address.postal_code', ''), registered_office_postcode)
        AS registered_office_postcode,
    coalesce(nullif(item ->> '$.registered_office_address.locality', ''), registered_office_post_town)
        AS registered_office_post_town,
    last_updated
FROM (SELECT *, unnest(['canonical', 'padded', 'exact']) AS form FROM scan_profiles) p
LEFT JOIN hits h ON h.form = p.form AND requested_id = registered_number AND entity_current_legal_name <> ''
