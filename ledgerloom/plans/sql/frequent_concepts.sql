SELECT concept, count(*) AS approx_count, sum(count(*)) OVER ()::BIGINT AS total_facts
FROM account_facts
WHERE concept <> ''
GROUP BY concept
QUALIFY approx_count >= 0.0015 * total_facts
