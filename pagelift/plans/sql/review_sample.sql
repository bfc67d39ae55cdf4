SELECT account_id, entity,
       (row_number() OVER (PARTITION BY account_id, entity ORDER BY sha256(entity || '/' || record_id)))::INT AS sample_no,
       record_id, record, count(*) OVER (PARTITION BY account_id, entity) AS population
FROM current_versions
QUALIFY sample_no <= 20
