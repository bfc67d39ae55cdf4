WITH sides AS (
    SELECT account_id, entity, record_id, earlier.run_id AS old_run_id, later.run_id AS new_run_id,
           any_value(map(keys, texts)) FILTER (r.run_id = earlier.run_id) AS was,
           any_value(map(keys, texts)) FILTER (r.run_id = later.run_id) AS now
    FROM snapshots later
    JOIN snapshots earlier USING (account_id, entity)
    JOIN snapshot_records r USING (account_id, entity)
    WHERE later.is_latest AND earlier.snapshot_no = later.snapshot_no - 1 AND r.snapshot_no >= earlier.snapshot_no
    GROUP BY ALL
)
SELECT account_id, entity, record_id, old_run_id, new_run_id,
       CASE WHEN was IS NULL THEN 'added' WHEN now IS NULL THEN 'removed' ELSE 'changed' END AS change,
       if(change = 'changed', list_unique(list_filter(map_keys(was) || map_keys(now),
           lambda key: was[key] IS DISTINCT FROM now[key])), NULL)::INT AS changed_keys
FROM sides
WHERE changed_keys IS DISTINCT FROM 0
