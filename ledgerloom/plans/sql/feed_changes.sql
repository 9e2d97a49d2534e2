WITH best AS (
    SELECT * FROM _merge_rows WHERE NOT is_blank(registered_number)
    QUALIFY row_number() OVER (
        PARTITION BY store_year, store_half, registered_number, key_date, origin ORDER BY source_seq DESC
    ) = 1
)
SELECT winner.store_year, winner.store_half, winner.registered_number, winner.key_date,
    if(previous.origin IS NULL, 'added', 'replaced') AS change_kind, winner.arrival_seq, winner.current_assets,
    previous.filing_seq AS previous_filing_seq, previous.current_assets AS previous_current_assets
FROM best AS winner LEFT JOIN best AS previous
    ON previous.origin = 'stored' AND previous.registered_number = winner.registered_number
    AND previous.store_year = winner.store_year AND previous.store_half = winner.store_half
    AND previous.key_date IS NOT DISTINCT FROM winner.key_date
WHERE winner.origin = 'incoming'
