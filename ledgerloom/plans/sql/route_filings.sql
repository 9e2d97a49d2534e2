WITH dated AS (
    SELECT DISTINCT arrival_seq,
        coalesce(
            key_date,
            if(regexp_full_match(run_code, '\d{4}-\d\d'), try_cast(run_code || '-15' AS DATE), NULL),
            to_utc_day(received_at)
        ) AS route_date,
        CASE WHEN key_date IS NULL THEN 'fallback' WHEN to_day(balance_sheet_date) IS NULL THEN 'period_end'
        ELSE 'balance_sheet_date' END AS routed_by
    FROM _incoming
)
SELECT *, year(route_date)::INT AS store_year, to_half(route_date) AS store_half FROM dated
