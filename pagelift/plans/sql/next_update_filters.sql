SELECT account_id, entity, max(updated_at) FILTER (updated_at <= fetched_at) AS high_water,
       '{"lastUpdate":"' || high_water::DATE || '"}' AS next_filter,
       count(*) FILTER (updated_at > fetched_at) AS future_dated
FROM landed
GROUP BY account_id, entity
