SELECT account_id, entity, page_no, 100 * page_no AS skip, 100 AS take, url, status, doc IS NOT NULL AS is_json, body
FROM fetched_pages
