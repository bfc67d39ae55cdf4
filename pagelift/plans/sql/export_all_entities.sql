WITH walks AS (
    SELECT account_id, entity, count(*) AS pages, sum(len(items))::BIGINT AS elements, bool_or(failed) AS failed,
           max(status) FILTER (failed) AS error_status
    FROM fetched_pages GROUP BY ALL
)
SELECT account_id, entity,
       CASE WHEN NOT has_credentials THEN 'no_credentials' WHEN method IS NULL THEN 'bad_catalog'
            WHEN failed THEN 'failed' ELSE 'exported' END AS outcome,
       coalesce(pages, 0) AS pages, if(outcome = 'exported', elements, NULL) AS record_count, error_status,
       if(outcome = 'exported', entity || '.jsonl', NULL) AS file_name
FROM collections LEFT JOIN walks USING (account_id, entity)
