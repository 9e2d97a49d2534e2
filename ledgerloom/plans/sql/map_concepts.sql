SELECT doc_id, fact_ord, field_name, concept, concept_rank, fact_text FROM _facts JOIN _map USING (concept)
