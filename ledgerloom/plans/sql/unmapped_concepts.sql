WITH unmapped AS (
    SELECT * FROM _facts WHERE concept NOT IN (SELECT concept FROM _map)
), candidates AS (
    SELECT DISTINCT u.concept, doc_id, field_name
    FROM unmapped u JOIN _map m ON string_split(u.concept, ':')[-1] = string_split(m.concept, ':')[-1]
), gains AS (
    SELECT * FROM candidates ANTI JOIN map_concepts USING (doc_id, field_name)
)
SELECT concept, count(*) AS fact_count, count(DISTINCT doc_id) AS doc_count,
    coalesce((SELECT list_sort(list(DISTINCT field_name)) FROM candidates c WHERE c.concept = u.concept), [])
        AS candidate_fields,
    (SELECT count(DISTINCT g.doc_id) FROM gains g WHERE g.concept = u.concept) AS docs_to_gain
FROM unmapped u
GROUP BY concept
