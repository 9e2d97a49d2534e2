WITH flags AS (
    SELECT left(run_code, 7) AS run_month, parse_error IS NULL AS parsed,
        NOT is_blank(registered_number) AS registered_number,
        NOT is_blank(entity_current_legal_name) AS entity_current_legal_name,
        to_day(balance_sheet_date) IS NOT NULL AS balance_sheet_date,
        to_day(period_start) IS NOT NULL AS period_start,
        to_day(period_end) IS NOT NULL AS period_end,
        COLUMNS('assets|debtors|cash_bank|within_one_year|share') IS NOT NULL
    FROM filings
)
SELECT run_month, field_name, count(*) FILTER (parsed) AS parsed_rows, count(*) FILTER (NOT parsed) AS error_rows,
    count(*) FILTER (parsed AND filled) AS filled_rows, filled_rows / nullif(parsed_rows, 0) AS fill_rate
FROM flags UNPIVOT (filled FOR field_name IN (COLUMNS(* EXCLUDE (run_month, parsed))))
GROUP BY run_month, field_name
