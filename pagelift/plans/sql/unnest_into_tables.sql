WITH RECURSIVE nodes AS (
    SELECT account_id, entity, record_id, '' AS table_path, '' AS row_path, NULL::VARCHAR AS parent_path,
           '' AS column_path, doc AS node
    FROM current_versions
    UNION ALL
    SELECT account_id, entity, record_id,
           if(key IS NULL, table_path || column_path || '/*', table_path),
           if(key IS NULL, row_path || column_path || '/' || position, row_path),
           if(key IS NULL, row_path, parent_path),
           coalesce(column_path || '/' || replace(replace(replace(key, '~', '~0'), '/', '~1'), '*', '~2'), ''),
           child
    FROM (
        SELECT *, unnest(json_keys(node)) AS key, unnest(range(json_array_length(node)::BIGINT)) AS position,
               unnest(if(json_type(node) = 'ARRAY', node -> '$[*]', node -> '$.*')) AS child
        FROM nodes)
), cells AS (
    SELECT * EXCLUDE (node), if(json_type(node) IN ('ARRAY', 'OBJECT'), NULL, node ->> '$') AS cell FROM nodes
)
SELECT * FROM cells
QUALIFY cell IS NOT NULL
    OR column_path = '' AND count(cell) OVER (PARTITION BY account_id, entity, record_id, row_path) = 0
