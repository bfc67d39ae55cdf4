WITH settings AS (
    SELECT run_id, path, coalesce(out_format, 'jsonl') AS format, least(coalesce(take, 100), max_records) AS first_take,
           coalesce(nullif(output_path, ''), entity || '.' || format) AS output_name, rtrim(base_url, '/') || path AS url,
           CASE WHEN api_key <> '' THEN if(token <> '', 'both', 'key') WHEN token <> '' THEN 'token' END AS auth,
           json(try_cast(coalesce(nullif(filter_json, ''), 'null') AS JSON)) AS filters
    FROM export_runs LEFT JOIN entity_catalog USING (entity) LEFT JOIN api_accounts USING (account_id)
)
SELECT run_id,
       CASE WHEN path IS NULL THEN 'unknown_entity'
            WHEN format NOT IN ('jsonl', 'csv') THEN 'bad_format'
            WHEN filters IS NULL OR json_type(filters) <> 'OBJECT'
                AND filters::VARCHAR NOT IN ('null', 'false', '0', '-0', '0.0', '-0.0', '""', '[]') THEN 'bad_filter'
            WHEN list_has_any(json_keys(filters), ['skip', 'take']) THEN 'paging_in_filter'
            WHEN settings.auth IS NULL THEN 'no_credentials'
            WHEN settings.first_take <= 0 THEN 'nothing_to_fetch'
            ELSE 'ok' END AS verdict,
       if(verdict = 'ok', first_take, NULL)::INT AS first_take,
       if(verdict = 'ok', output_name, NULL) AS output_name,
       if(verdict = 'ok', url, NULL) AS url,
       if(verdict = 'ok', auth, NULL) AS auth
FROM settings
