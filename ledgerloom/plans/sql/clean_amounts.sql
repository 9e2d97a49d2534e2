SELECT DISTINCT doc_id, fact_ord, to_amount(fact_text) AS amount, to_kind(fact_text) AS value_kind
FROM account_facts
WHERE fact_tag = 'nonFraction'
