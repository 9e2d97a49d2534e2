WITH sized AS (
    SELECT *, count(*) OVER (PARTITION BY company_key) AS board FROM _appointments
)
SELECT a.company_key AS company_a, b.company_key AS company_b, list(officer ORDER BY officer) AS shared_officers,
    count(*) / (a.board + b.board - count(*)) AS overlap
FROM sized a JOIN sized b USING (officer)
WHERE a.company_key < b.company_key
GROUP BY a.company_key, b.company_key, a.board, b.board
