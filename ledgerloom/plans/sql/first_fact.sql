SELECT doc_id, concept, fact_ord, fact_tag, fact_text,
    count(*) OVER same AS fact_count, count(DISTINCT fact_text) OVER same AS distinct_texts
FROM _facts
WINDOW same AS (PARTITION BY doc_id, concept)
QUALIFY row_number() OVER (same ORDER BY fact_tag <> 'nonFraction', fact_ord) = 1
