SELECT run_id, page_no, pos::INT AS pos, account_id, entity, nullif(element ->> 'id', '') AS record_id,
       element ->> 'note' AS note,
       if(json_type(element) = 'OBJECT', list_unique(json_keys(element)), NULL)::INT AS key_count,
       coalesce(element::VARCHAR, 'null') AS record
FROM (SELECT *, unnest(items) AS element, unnest(range(list_length)) AS pos FROM listed_pages WHERE NOT failed)
