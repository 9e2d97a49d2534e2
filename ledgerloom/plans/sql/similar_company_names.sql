WITH names AS (
    SELECT company_key, to_plain_name(entity_current_legal_name) AS plain FROM unique_register
), trigrams AS (
    SELECT DISTINCT company_key, substring(plain, place, 3) AS trigram
    FROM (SELECT *, unnest(range(1, length(plain) - 1)) AS place FROM names)
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY company_key) AS size FROM trigrams
)
SELECT a.company_key AS company_a, b.company_key AS company_b,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM sized a JOIN sized b USING (trigram)
WHERE a.company_key < b.company_key
GROUP BY a.company_key, b.company_key, a.size, b.size
HAVING similarity >= 0.8
