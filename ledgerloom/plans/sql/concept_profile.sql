SELECT concept, fact_count, doc_count,
    to_kind(first_text) AS value_kind, left(coalesce(trimmed(first_text), ''), 120) AS sample_text
FROM (
    SELECT concept, count(*) AS fact_count, count(DISTINCT doc_id) AS doc_count,
        first(fact_text ORDER BY doc_id, fact_ord) AS first_text
    FROM account_facts
    WHERE concept <> ''
    GROUP BY ALL
)
