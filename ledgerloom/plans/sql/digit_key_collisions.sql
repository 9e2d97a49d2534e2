WITH mentions AS (
    SELECT filing_seq, NULL AS entry_seq, unnest([registered_number, company_id]) AS number FROM filings
    UNION ALL
    SELECT NULL, entry_seq, unnest([registered_number, companynumber, company_number]) FROM company_register
)
SELECT digit_key, list_sort(list(DISTINCT canonical)) AS canonical_numbers,
    count(DISTINCT filing_seq) AS filing_count, count(DISTINCT entry_seq) AS entry_count
FROM (SELECT *, to_digit_key(number) AS digit_key, to_canonical(number) AS canonical FROM mentions)
WHERE digit_key IS NOT NULL AND canonical IS NOT NULL
GROUP BY digit_key
HAVING count(DISTINCT canonical) > 1
