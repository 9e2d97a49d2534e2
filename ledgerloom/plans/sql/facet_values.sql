SELECT facet_name, facet_value, count(*) AS company_count,
    row_number() OVER (PARTITION BY facet_name ORDER BY facet_value)::INT AS list_position
FROM unique_register UNPIVOT (facet_value FOR facet_name IN (company_type, company_status))
GROUP BY facet_name, facet_value
