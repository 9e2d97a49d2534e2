SELECT response_id AS last_response_id, endpoint, requested_id, start_index,
    count(*) OVER lookup AS attempts, fetched_at AS last_fetched_at, http_status AS last_status,
    CASE coalesce(http_status::VARCHAR, 'none')
        WHEN '404' THEN 'not_found' WHEN '429' THEN 'rate_limited' WHEN '200' THEN 'bad_body'
        WHEN 'none' THEN 'no_answer' ELSE 'http_error'
    END AS reason,
    http_status IS DISTINCT FROM 404 AS worth_retry
FROM _answers
WINDOW lookup AS (PARTITION BY endpoint, requested_id, start_index)
QUALIFY NOT bool_or(usable) OVER lookup
    AND row_number() OVER (lookup ORDER BY fetched_at DESC, response_id DESC) = 1
