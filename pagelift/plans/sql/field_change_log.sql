WITH steps AS (
    SELECT *, map(keys, texts) AS now,
           lag(map(keys, texts)) OVER (PARTITION BY account_id, entity, record_id ORDER BY fetched_at, run_id, page_no, pos) AS was
    FROM sightings
)
SELECT run_id, page_no, pos, key_name, account_id, entity, record_id, fetched_at AS seen_at,
       was[key_name] AS old_text, now[key_name] AS new_text
FROM (SELECT *, unnest(list_distinct(keys || map_keys(was))) AS key_name FROM steps WHERE was IS NOT NULL)
WHERE old_text IS DISTINCT FROM new_text
