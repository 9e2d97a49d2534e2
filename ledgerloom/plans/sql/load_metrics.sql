WITH marked AS (
    SELECT *, origin = 'incoming' AS is_new, is_new AND NOT is_blank(registered_number) AS accepted,
        to_json([registered_number, key_date::VARCHAR]) AS merge_key
    FROM _merge_rows
)
SELECT store_year, store_half,
    count(*) FILTER (is_new) AS received_rows,
    count(*) FILTER (is_new AND NOT accepted) AS rejected_rows,
    count(parse_error) FILTER (is_new) AS error_rows,
    count(DISTINCT registered_number) FILTER (accepted) AS distinct_numbers,
    count(DISTINCT merge_key) FILTER (accepted OR NOT is_new) - count(DISTINCT merge_key) FILTER (NOT is_new)
        AS added_keys,
    count(DISTINCT merge_key) FILTER (accepted) - added_keys AS replaced_keys,
    count(*) FILTER (NOT is_new) AS rows_before,
    if(distinct_numbers = 0, rows_before, count(DISTINCT merge_key) FILTER (accepted OR NOT is_new)) AS rows_after
FROM marked
GROUP BY store_year, store_half
HAVING received_rows > 0
