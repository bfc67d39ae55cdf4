WITH RECURSIVE tasks AS (
    SELECT account_id, record_id, nullif(doc ->> 'parentId', '') AS parent FROM current_versions WHERE entity = 'tasks'
), placed AS (
    SELECT account_id, record_id, if(parent IS NULL, 'rooted', 'orphaned') AS chain, record_id AS top_id, 0 AS depth
    FROM tasks t
    WHERE NOT EXISTS (SELECT 1 FROM tasks above WHERE above.account_id = t.account_id AND above.record_id = t.parent)
    UNION ALL
    SELECT t.account_id, t.record_id, chain, top_id, depth + 1
    FROM placed JOIN tasks t ON t.account_id = placed.account_id AND t.parent = placed.record_id
)
SELECT account_id, record_id, coalesce(chain, 'cyclic') AS chain, top_id, depth
FROM tasks LEFT JOIN placed USING (account_id, record_id)
