WITH mentions AS (
    SELECT store_year, store_half, filing_seq, 1 AS place, registered_number AS number FROM filings
    UNION ALL SELECT store_year, store_half, filing_seq, 2, company_id FROM filings
    UNION ALL SELECT store_year, store_half, NULL, NULL, registered_number FROM company_register
), keyed AS (
    SELECT *, 'digit' AS key_form, to_digit_key(number) AS number_key FROM mentions
    UNION ALL SELECT *, 'canonical', to_canonical(number) FROM mentions
)
SELECT store_year, store_half, key_form, number_key,
    first(number ORDER BY place, filing_seq) AS first_spelling, count(DISTINCT filing_seq) AS filing_count
FROM keyed
WHERE number_key IS NOT NULL
GROUP BY ALL
HAVING count(filing_seq) = count(*)
