WITH counted AS (
    SELECT company_key, last_updated,
        [entity_current_legal_name, lower(company_status), registered_office_postcode] AS state
    FROM _entries
    WHERE last_updated IS NOT NULL
    QUALIFY entry_seq = max(entry_seq) OVER (PARTITION BY company_key, last_updated)
), marked AS (
    SELECT *, state IS DISTINCT FROM lag(state) OVER (PARTITION BY company_key ORDER BY last_updated) AS starts
    FROM counted
), numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY company_key ORDER BY last_updated)::INT AS version_no FROM marked
)
SELECT company_key, version_no, state[1] AS entity_current_legal_name, state[2] AS company_status,
    state[3] AS registered_office_postcode, min(last_updated) AS valid_from,
    lead(min(last_updated)) OVER (PARTITION BY company_key ORDER BY version_no) AS valid_to,
    count(*) AS entry_count
FROM numbered
GROUP BY company_key, version_no, state
