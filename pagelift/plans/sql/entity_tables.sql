WITH elements AS (
    SELECT account_id, entity, unnest(items) AS element
    FROM (SELECT * FROM fetched_pages QUALIFY NOT bool_or(failed) OVER (PARTITION BY account_id, entity))
)
SELECT entity, count(account_id) AS element_count, count(DISTINCT account_id) AS account_count,
       count(DISTINCT (account_id, element ->> 'id')) FILTER ((element ->> 'id') <> '') AS id_count,
       list_unique(flatten(list(json_keys(element))))::BIGINT AS key_count
FROM entity_catalog LEFT JOIN elements USING (entity)
WHERE pagination IN ('query', 'body')
GROUP BY entity
