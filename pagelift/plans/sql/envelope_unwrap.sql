SELECT run_id, page_no, shape, len(items)::INT AS list_length,
       len(list_filter(items, lambda item: json_type(item) = 'OBJECT'))::INT AS object_count
FROM listed_pages
