SELECT run_id, seq_no, page_no, pos, nullif(element ->> 'id', '') AS record_id
FROM kept_elements
WHERE max_records IS NOT NULL
