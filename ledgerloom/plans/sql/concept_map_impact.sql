WITH by_default AS (
    SELECT * FROM _facts JOIN concept_map USING (concept)
    WHERE map_layer = 'default'
    QUALIFY row_number() OVER (
        PARTITION BY doc_id, field_name ORDER BY concept_rank, fact_tag <> 'nonFraction', fact_ord
    ) = 1
)
SELECT doc_id, field_name,
    CASE WHEN o.fact_ord IS NULL THEN 'gained' WHEN n.fact_ord IS NULL THEN 'lost' ELSE 'switched' END
        AS change_kind,
    o.concept AS old_concept, o.fact_text AS old_text, n.concept AS new_concept, n.fact_text AS new_text
FROM by_default o FULL JOIN resolve_fields n USING (doc_id, field_name)
WHERE o.fact_ord IS DISTINCT FROM n.fact_ord
