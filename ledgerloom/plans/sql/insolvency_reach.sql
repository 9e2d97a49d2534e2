-- No shortest path is as long as its group is large, which ends the recursion.
WITH RECURSIVE walks(company_key, hops, nearest_key) AS (
    SELECT company_key, 0, company_key FROM unique_register
    WHERE lower(company_status) IN ('liquidation', 'administration')
    UNION
    SELECT neighbour, hops + 1, nearest_key
    FROM walks JOIN _links USING (company_key) JOIN officer_groups USING (company_key)
    WHERE hops + 1 < group_size
)
SELECT * FROM walks QUALIFY row_number() OVER (PARTITION BY company_key ORDER BY hops, nearest_key) = 1
