WITH marked AS (
    SELECT *,
        EXISTS (SELECT 1 FROM _entries e WHERE e.company_key = f.company_key) AS in_any,
        EXISTS (
            SELECT 1 FROM _entries e
            WHERE e.company_key = f.company_key AND e.store_year = f.store_year AND e.store_half = f.store_half
        ) AS in_same
    FROM _filings f
)
SELECT store_year, store_half, count(*) AS filing_count, count(*) - count(company_key) AS keyless_filings,
    count(DISTINCT company_key) AS company_count,
    count(DISTINCT company_key) FILTER (in_same) AS in_same_half,
    count(DISTINCT company_key) FILTER (in_any) AS in_any_half,
    count(*) FILTER (NOT in_any) AS unsearchable_filings,
    in_any_half / nullif(company_count, 0) AS coverage
FROM marked
GROUP BY store_year, store_half
