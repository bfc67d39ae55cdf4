SELECT account_id, entity, record_id, run_id, updated_at, record, seen AS sightings
FROM current_versions
JOIN (SELECT account_id, entity, record_id, count(*) AS seen FROM sightings GROUP BY ALL) USING (account_id, entity, record_id)
