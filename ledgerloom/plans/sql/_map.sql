-- The concept map in force.
SELECT field_name, concept, min(concept_rank) AS concept_rank
FROM concept_map
WHERE concept <> '' AND map_layer = if(
    field_name IN (SELECT field_name FROM concept_map WHERE map_layer = 'override'), 'override', 'default'
)
GROUP BY ALL
