SELECT account_id, entity, record_id, updated_at, fetched_at, record
FROM current_versions
