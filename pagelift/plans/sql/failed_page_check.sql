SELECT run_id, page_no,
       CASE WHEN status IS NULL THEN 'connection' WHEN status >= 400 THEN 'http' ELSE 'not_json' END AS kind,
       status, url, left(body, 500) AS body_start, elements_before
FROM read_pages
WHERE failed
