WITH applied AS (
    SELECT seen.*, r.started_at, seen.run_id = latest.run_id AS is_base
    FROM sightings seen
    JOIN snapshots latest USING (account_id, entity)
    JOIN export_runs r ON r.run_id = seen.run_id
    WHERE is_latest AND (is_base OR r.started_at > latest.started_at AND max_records IS NULL
        AND json_keys(try_cast(filter_json AS JSON)) = ['lastUpdate'])
)
SELECT account_id, entity, record_id, run_id,
       CASE WHEN is_base THEN 'snapshot' WHEN bool_or(is_base) OVER same_record THEN 'replaced' ELSE 'added' END AS origin,
       record
FROM applied
WINDOW same_record AS (PARTITION BY account_id, entity, record_id)
QUALIFY row_number() OVER (same_record ORDER BY started_at DESC, run_id DESC, page_no DESC, pos DESC) = 1
