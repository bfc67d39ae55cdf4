SELECT run_id, seq_no, page_no, pos, nullif(element ->> 'id', '') AS record_id, element ->> 'note' AS note
FROM kept_elements
