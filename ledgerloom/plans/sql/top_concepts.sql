SELECT run_month,
    row_number() OVER (PARTITION BY run_month ORDER BY fact_count DESC, first_seen)::INT AS frequency_rank,
    concept, fact_count, fact_count / sum(fact_count) OVER (PARTITION BY run_month) AS fact_share
FROM (
    SELECT left(run_code, 7) AS run_month, concept, count(*) AS fact_count, min([doc_id, fact_ord]) AS first_seen
    FROM account_facts
    WHERE concept <> ''
    GROUP BY ALL
)
QUALIFY frequency_rank <= 30
