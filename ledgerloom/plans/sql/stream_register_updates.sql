SELECT o.* EXCLUDE (hit_position, last_updated), coalesce(officers, []) AS officers, last_updated
FROM overlay_search_hits o LEFT JOIN collect_officers ON requested_id = registered_number
