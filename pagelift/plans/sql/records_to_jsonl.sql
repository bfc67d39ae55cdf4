SELECT entity, row_number() OVER (PARTITION BY entity ORDER BY run_id, page_no, pos) - 1 AS line_no,
       nullif(doc ->> 'id', '') AS record_id, doc ->> 'note' AS note, json_keys(doc)[1] AS first_key,
       if(json_type(doc) = 'OBJECT', list_unique(json_keys(doc)), NULL)::INT AS key_count
FROM (SELECT DISTINCT *, try_cast(record AS JSON) AS doc FROM landed_records)
WHERE doc IS NOT NULL
