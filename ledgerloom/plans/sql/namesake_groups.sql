SELECT company_key, plain_name,
    min(company_key) OVER (PARTITION BY plain_name) AS group_key,
    count(*) OVER (PARTITION BY plain_name) AS group_size
FROM (SELECT company_key, to_plain_name(entity_current_legal_name) AS plain_name FROM unique_register)
WHERE plain_name <> ''
QUALIFY group_size > 1
