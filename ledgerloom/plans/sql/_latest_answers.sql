-- The latest usable answer to each lookup.
SELECT * FROM _answers
WHERE usable
QUALIFY row_number() OVER (
    PARTITION BY endpoint, requested_id, if(endpoint = 'officers', start_index, NULL)
    ORDER BY fetched_at DESC, response_id DESC
) = 1
