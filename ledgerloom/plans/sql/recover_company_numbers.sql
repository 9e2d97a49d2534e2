WITH lost AS (
    SELECT filing_seq, entity_current_legal_name AS filed_name, to_plain_name(entity_current_legal_name) AS typed
    FROM _filings
    WHERE coalesce(company_key, '99999999') = '99999999' AND typed <> ''
), bearers AS (
    SELECT DISTINCT company_key, to_plain_name(entity_current_legal_name) AS known
    FROM _entries
    WHERE company_key <> '99999999' AND known <> ''
), candidates AS (
    -- One edit leaves the texts equal before some place, and after it once a code point of the longer is skipped.
    SELECT typed, company_key, (typed <> known)::INT AS edit_distance
    FROM (SELECT DISTINCT typed FROM lost) JOIN bearers ON abs(length(typed) - length(known)) <= 1
    WHERE CASE WHEN levenshtein(typed, known) <= 4 THEN list_bool_or(list_transform(
        range(greatest(length(typed), length(known))),
        lambda place: left(typed, place) = left(known, place)
            AND substr(typed, place + 1 + (length(typed) >= length(known))::INT)
                = substr(known, place + 1 + (length(known) >= length(typed))::INT)
    )) END
    QUALIFY edit_distance = min(edit_distance) OVER (PARTITION BY typed)
)
SELECT filing_seq, filed_name, count(DISTINCT company_key) AS candidate_count, min(edit_distance) AS edit_distance,
    if(candidate_count = 1, min(company_key), NULL) AS recovered_key
FROM lost LEFT JOIN candidates USING (typed)
GROUP BY filing_seq, filed_name
