-- The facts that name a concept, each once.
SELECT DISTINCT * FROM account_facts WHERE concept <> ''
