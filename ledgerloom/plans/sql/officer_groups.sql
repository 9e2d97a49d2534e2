WITH RECURSIVE reachable(company_key, other) AS (
    SELECT company_key, company_key FROM _entries
    UNION
    SELECT neighbour, other FROM reachable JOIN _links USING (company_key)
)
SELECT company_key, min(other) AS group_key, count(*) AS group_size FROM reachable GROUP BY ALL
