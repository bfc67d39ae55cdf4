WITH counts AS (
    SELECT account_id, entity, run_id, key_name, count(*) AS record_count
    FROM (SELECT *, unnest(keys) AS key_name FROM snapshot_records)
    GROUP BY ALL
)
SELECT later.account_id, later.entity, later.run_id, key_name, earlier.run_id AS previous_run_id,
       any_value(if(c.run_id = later.run_id, 'added', 'removed')) AS change, any_value(c.record_count) AS record_count
FROM snapshots later
JOIN snapshots earlier USING (account_id, entity)
JOIN counts c USING (account_id, entity)
WHERE later.snapshot_no = earlier.snapshot_no + 1 AND c.run_id IN (later.run_id, earlier.run_id)
GROUP BY ALL
HAVING count(*) = 1
