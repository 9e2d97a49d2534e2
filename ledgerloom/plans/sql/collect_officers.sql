WITH pages AS (
    SELECT requested_id, start_index, body_text -> '$.items[*]' AS items
    FROM _latest_answers
    WHERE endpoint = 'officers' AND start_index IN (0, 100, 200, 300, 400)
), pages_read AS (
    SELECT * FROM pages p
    WHERE start_index / 100 = (
        SELECT count(*) FROM pages earlier
        WHERE earlier.requested_id = p.requested_id AND earlier.start_index < p.start_index
            AND len(earlier.items) >= 100
    )
), first_seen AS (
    SELECT requested_id, item ->> 'name' AS officer, min([start_index, place]) AS place
    FROM (SELECT *, unnest(items) AS item, generate_subscripts(items, 1) AS place FROM pages_read)
    WHERE officer <> ''
    GROUP BY ALL
)
SELECT requested_id,
    coalesce((SELECT list(officer ORDER BY place) FROM first_seen s WHERE s.requested_id = a.requested_id), [])
        AS officers,
    (SELECT count(*) FROM pages_read p WHERE p.requested_id = a.requested_id)::INT AS pages_read
FROM (SELECT DISTINCT requested_id FROM api_responses WHERE endpoint = 'officers') a
