SELECT date_text, to_day(date_text) AS parsed_date, occurrences
FROM (
    SELECT date_text, count(*) AS occurrences
    FROM (SELECT * FROM filings UNION ALL BY NAME SELECT * FROM incoming_filings)
    UNPIVOT (date_text FOR source IN (balance_sheet_date, period_start, period_end, report_date))
    GROUP BY ALL
)
