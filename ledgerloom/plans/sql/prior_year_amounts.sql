WITH own_contexts AS (
    SELECT doc_id, first(context_ref ORDER BY fact_ord) AS own_context
    FROM account_facts
    WHERE fact_tag = 'nonNumeric' AND context_ref IS NOT NULL
    GROUP BY ALL
), own_values AS (
    SELECT doc_id, field_name, first(fact_text ORDER BY concept_rank, fact_tag <> 'nonFraction', fact_ord) AS own_text
    FROM _facts JOIN _map USING (concept) JOIN own_contexts USING (doc_id)
    WHERE context_ref = own_context
    GROUP BY ALL
)
SELECT doc_id, field_name, fact_ord, context_ref, own_context,
    amount AS extracted_amount, to_amount(own_text) AS own_amount
FROM resolve_fields
JOIN _facts USING (doc_id, fact_ord)
JOIN own_contexts USING (doc_id)
LEFT JOIN own_values USING (doc_id, field_name)
WHERE context_ref <> own_context AND field_name NOT IN
    ('company_id', 'entity_current_legal_name', 'balance_sheet_date', 'period_start', 'period_end')
