SELECT doc_id, field_name, concept, fact_ord, fact_text,
    CASE WHEN field_name NOT IN
        ('company_id', 'entity_current_legal_name', 'balance_sheet_date', 'period_start', 'period_end')
    THEN to_amount(fact_text) END AS amount
FROM _facts JOIN _map USING (concept)
QUALIFY row_number() OVER (
    PARTITION BY doc_id, field_name ORDER BY concept_rank, fact_tag <> 'nonFraction', fact_ord
) = 1
