WITH worklist AS (
    SELECT store_year, store_half, number_key AS registered_number,
        row_number() OVER (ORDER BY store_year, store_half, number_key) AS place
    FROM missing_ids
    WHERE key_form = 'digit'
)
SELECT store_year, store_half, registered_number, if(place <= 300, 1, 2) AS run_no,
    entity_current_legal_name, company_status, last_updated
FROM register_bulk_fill JOIN worklist USING (store_year, store_half, registered_number)
