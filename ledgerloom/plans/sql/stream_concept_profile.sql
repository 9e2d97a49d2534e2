SELECT run_code, concept, fact_count, first_doc_id,
    to_kind(first_text) AS value_kind, left(coalesce(trimmed(first_text), ''), 120) AS sample_text
FROM (
    SELECT run_code, concept, count(*) AS fact_count, min(doc_id) AS first_doc_id,
        first(fact_text ORDER BY doc_id, fact_ord) AS first_text
    FROM account_facts
    WHERE concept <> ''
    GROUP BY ALL
)
