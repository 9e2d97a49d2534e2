WITH compared AS (
    SELECT filing_seq, company_key,
        f.entity_current_legal_name AS filed_name, to_plain_name(f.entity_current_legal_name) AS filed_plain,
        e.entity_current_legal_name AS register_name, to_plain_name(e.entity_current_legal_name) AS register_plain
    FROM _keyed_filings f JOIN unique_register e USING (company_key)
)
SELECT filing_seq, company_key, filed_name, register_name,
    -- DuckDB counts edits in bytes, so each character is first replaced by a one-byte stand-in.
    levenshtein(
        array_to_string(list_transform(string_split(filed_plain, ''), lambda c: chr(list_position(alphabet, c))), ''),
        array_to_string(list_transform(string_split(register_plain, ''), lambda c: chr(list_position(alphabet, c))), '')
    )::INT AS edit_distance,
    EXISTS (
        SELECT 1 FROM _entries e
        WHERE e.company_key = c.company_key AND to_plain_name(e.entity_current_legal_name) = filed_plain
    ) AS known_name
FROM (SELECT *, list_distinct(string_split(filed_plain || register_plain, '')) AS alphabet FROM compared) c
WHERE filed_plain <> '' AND register_plain <> '' AND filed_plain <> register_plain
