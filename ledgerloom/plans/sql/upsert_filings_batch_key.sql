WITH halves AS (
    SELECT store_year, store_half, if(count(balance_sheet_date) > 0, 'balance_sheet_date', 'period_end') AS key_column
    FROM _merge_rows
    WHERE origin = 'incoming'
    GROUP BY ALL
), keyed AS (
    SELECT DISTINCT * EXCLUDE (key_date), if(key_column = 'period_end', period_end, balance_sheet_date) AS key_text
    FROM _merge_rows JOIN halves USING (store_year, store_half)
)
SELECT store_year, store_half, registered_number, key_date, key_column, origin, source_seq, current_assets,
    count(*) OVER same AS merged_rows
FROM (SELECT *, to_day(key_text) AS key_date FROM keyed)
WINDOW same AS (PARTITION BY store_year, store_half, registered_number, key_date)
QUALIFY row_number() OVER (same ORDER BY origin, source_seq DESC) = 1
