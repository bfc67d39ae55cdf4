SELECT account_id, entity, run_id, record_count,
       median(record_count::DOUBLE) OVER (PARTITION BY account_id, entity ORDER BY snapshot_no
           ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS usual_count,
       coalesce(record_count < usual_count / 2, false) AS is_suspect
FROM snapshots
