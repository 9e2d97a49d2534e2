SELECT raw_number, to_digit_key(raw_number) AS digit_key, to_padded(raw_number) AS padded_number,
    to_canonical(raw_number) AS canonical_number, occurrences
FROM (
    SELECT raw_number, count(*) AS occurrences
    FROM filings UNPIVOT (raw_number FOR source IN (registered_number, company_id))
    GROUP BY ALL
)
