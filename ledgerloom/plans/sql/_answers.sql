-- The responses, each marked as usable or not.
SELECT *,
    coalesce(http_status = 200 AND CASE WHEN json_valid(body_text) THEN json_type(body_text) = 'OBJECT' END, false)
        AS usable
FROM api_responses
