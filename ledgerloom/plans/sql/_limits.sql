-- The amount limits of the saved searches; one that is no number has a null bound.
SELECT request_id, amount_name, is_min,
    if(regexp_full_match(trimmed(bound_text), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'), trimmed(bound_text), NULL)::DOUBLE
        AS bound
FROM (
    SELECT request_id, amount_name, unnest([true, false]) AS is_min, unnest([min_text, max_text]) AS bound_text
    FROM (SELECT request_id, unnest(amount_bounds, recursive := true) FROM search_requests)
)
WHERE NOT is_blank(bound_text) AND amount_name IN (SELECT amount_name FROM _amounts)
