SELECT account_id, entity, record_id, latest.run_id AS snapshot_run_id, started_at AS deleted_as_of,
       max(fetched_at) AS last_seen_at
FROM target_records
JOIN snapshots latest USING (account_id, entity)
LEFT JOIN sightings seen USING (account_id, entity, record_id)
WHERE is_latest
GROUP BY ALL
HAVING count(*) FILTER (seen.run_id = latest.run_id OR fetched_at >= started_at) = 0
