SELECT account_id, entity, s.run_id, record_id,
       arg_max(r.run_id, r.snapshot_no) FILTER (r.snapshot_no < s.snapshot_no) AS before_run_id,
       arg_min(r.run_id, r.snapshot_no) FILTER (r.snapshot_no >= s.snapshot_no) AS after_run_id
FROM snapshots s JOIN snapshot_records r USING (account_id, entity)
GROUP BY ALL
HAVING before_run_id IS NOT NULL AND after_run_id <> s.run_id
