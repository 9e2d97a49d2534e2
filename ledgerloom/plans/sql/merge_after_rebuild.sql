WITH merged AS (
    SELECT * FROM _merge_rows
    WHERE origin = 'stored' OR NOT is_blank(registered_number)
    QUALIFY NOT bool_or(origin = 'incoming') OVER (PARTITION BY store_year, store_half)
        OR row_number() OVER (
            PARTITION BY store_year, store_half, registered_number, key_date ORDER BY origin, source_seq DESC
        ) = 1
), placed AS (
    SELECT * REPLACE (
        coalesce(year(filing_date)::INT, store_year) AS store_year,
        coalesce(to_half(filing_date), store_half) AS store_half
    )
    FROM merged
    WHERE company_key IS NOT NULL
)
SELECT store_year, store_half, company_key, filing_date, origin, source_seq, count(*) OVER same AS merged_rows,
    current_assets
FROM placed
WINDOW same AS (PARTITION BY store_year, store_half, company_key, filing_date)
QUALIFY row_number() OVER (same ORDER BY origin, source_seq DESC) = 1
