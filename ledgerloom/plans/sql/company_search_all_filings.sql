SELECT * EXCLUDE (is_latest) FROM _pairs
WHERE entity_current_legal_name ILIKE '%limited%'
    AND incorporation_date BETWEEN DATE '2005-01-01' AND DATE '2020-12-31'
    AND shareholder_funds <= 50000
