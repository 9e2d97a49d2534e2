WITH months AS (
    SELECT left(run_code, 7) AS run_month, count(DISTINCT doc_id) AS docs,
        lag(run_month) OVER (ORDER BY run_month) AS previous_month,
        lag(docs) OVER (ORDER BY run_month) AS previous_docs
    FROM account_facts
    GROUP BY run_month
)
SELECT run_month, concept,
    count(DISTINCT doc_id) FILTER (left(run_code, 7) = run_month) AS doc_count,
    count(DISTINCT doc_id) FILTER (left(run_code, 7) = previous_month) AS previous_doc_count,
    doc_count / docs AS doc_share,
    previous_doc_count / previous_docs AS previous_doc_share,
    CASE WHEN previous_doc_count = 0 THEN 'appeared' WHEN doc_count = 0 THEN 'vanished' ELSE 'continued' END
        AS trend
FROM months JOIN _facts ON left(run_code, 7) IN (run_month, previous_month)
WHERE previous_month IS NOT NULL
GROUP BY run_month, concept, docs, previous_docs
