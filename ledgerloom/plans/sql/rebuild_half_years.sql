WITH placed AS (
    SELECT *,
        coalesce(year(filing_date)::INT, store_year) AS proper_year,
        coalesce(to_half(filing_date), store_half) AS proper_half
    FROM _keyed_filings
)
SELECT filing_seq, proper_year AS store_year, proper_half AS store_half, company_key, filing_date,
    proper_year <> placed.store_year OR proper_half <> placed.store_half AS moved,
    count(*) OVER same AS merged_rows, current_assets
FROM placed
WINDOW same AS (PARTITION BY proper_year, proper_half, company_key, filing_date)
QUALIFY filing_seq = max(filing_seq) OVER same
