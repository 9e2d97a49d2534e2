SELECT endpoint, to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS hour_start,
    count(*) AS response_count,
    count(*) FILTER (http_status = 200) AS ok_count,
    count(*) FILTER (http_status = 404) AS not_found_count,
    count(*) FILTER (http_status = 429) AS throttled_count,
    response_count - ok_count - not_found_count - throttled_count AS failed_count,
    throttled_count / response_count AS throttled_share
FROM api_responses
GROUP BY endpoint, hour_start
