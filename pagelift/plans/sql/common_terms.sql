-- The notions that the statements in this folder share. DuckDB evaluates only those that a statement uses.
WITH
bodies AS (
    SELECT DISTINCT *, status IS NULL OR status >= 400 OR NOT is_json AS failed, try_cast(body AS JSON) AS doc
    FROM api_pages
),
envelopes AS (
    SELECT *, CASE 'ARRAY'
        WHEN json_type(doc) THEN {'shape': 'array', 'items': doc -> '$[*]'}
        WHEN json_type(doc, '$.data') THEN {'shape': 'data', 'items': doc -> '$.data[*]'}
        WHEN json_type(doc, '$.value') THEN {'shape': 'value', 'items': doc -> '$.value[*]'}
        WHEN json_type(doc, '$.value.data') THEN {'shape': 'value_data', 'items': doc -> '$.value.data[*]'}
        ELSE {'shape': 'none', 'items': []::JSON[]} END AS found
    FROM bodies
),
listed_pages AS (
    SELECT * EXCLUDE (doc, found), found.shape, found.items,
           if(failed, 0, len(found.items)) AS list_length, list_length >= greatest(take, 1) AS is_full
    FROM envelopes
),
placed_pages AS (
    SELECT *, page_no = count(*) FILTER (is_full) OVER earlier AS is_reached,
           coalesce(sum(list_length) OVER earlier, 0)::BIGINT AS elements_before
    FROM listed_pages
    WINDOW earlier AS (PARTITION BY run_id ORDER BY page_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
read_pages AS (
    SELECT p.*, r.max_records
    FROM placed_pages p JOIN export_runs r USING (run_id)
    WHERE is_reached AND (max_records IS NULL OR elements_before < max_records)
),
kept_elements AS (
    SELECT run_id, max_records, page_no, pos::INT AS pos, elements_before + pos AS seq_no, element
    FROM (SELECT *, unnest(items) AS element, unnest(range(list_length)) AS pos FROM read_pages WHERE NOT failed)
    WHERE max_records IS NULL OR elements_before + pos < max_records
),
collections AS (
    SELECT account_id, entity, path AS endpoint, rtrim(base_url, '/') || path AS url,
           concat(api_key, token) <> '' AS has_credentials,
           CASE pagination WHEN 'query' THEN 'GET' WHEN 'body' THEN 'POST' END AS method,
           if(pagination = 'body', coalesce(try_cast(default_body AS JSON), '{}'), '{}') AS defaults
    FROM api_accounts, entity_catalog
),
recorded_pages AS (
    SELECT DISTINCT account_id, entity, url, skip // 100 AS page_no, status, body
    FROM (SELECT *, try_cast(request AS JSON) AS sent, try_cast(sent ->> 'skip' AS BIGINT) AS skip,
                 json_merge_patch(defaults, {'skip': skip, 'take': 100}) AS due
          FROM collections JOIN api_exchanges USING (account_id, method, endpoint) WHERE has_credentials)
    WHERE skip >= 0 AND skip % 100 = 0 AND json_contains(sent, due) AND json_contains(due, sent)
),
answered_pages AS (
    SELECT account_id, entity, url, page_no, if(r.page_no IS NULL, 200, status) AS status,
           if(r.page_no IS NULL, '[]', body) AS body
    FROM (SELECT account_id, entity, url, 0::BIGINT AS page_no FROM collections WHERE has_credentials AND method NOTNULL
          UNION SELECT account_id, entity, url, page_no + 1 FROM recorded_pages)
    LEFT JOIN recorded_pages r USING (account_id, entity, url, page_no)
),
fetched_pages AS (
    SELECT * FROM (
        SELECT *, try_cast(body AS JSON) AS doc, status IS NULL OR status >= 400 OR doc IS NULL AS failed,
               coalesce(list_filter(json_extract(doc, ['$', '$.data', '$.value', '$.value.data']),
                                    lambda found: json_type(found) = 'ARRAY')[1], '[]') -> '$[*]' AS items
        FROM answered_pages)
    QUALIFY page_no = count(*) FILTER (NOT failed AND len(items) >= 100)
        OVER (PARTITION BY account_id, entity ORDER BY page_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
landed AS (
    SELECT *, nullif(doc ->> 'id', '') AS record_id, json_keys(doc) AS keys, (doc ->> '$.*') AS texts,
           regexp_extract(doc ->> 'lastUpdate',
               '^(\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):\d\d:\d\d(?:\.\d{1,6})?)(?:Z|\+?(-?\b\d\d:\d\d))?$',
               ['clock', 'zone']) AS written,
           try_cast(written['clock'] AS TIMESTAMP) - coalesce(nullif(written['zone'], ''), '00:00')::INTERVAL AS updated_at,
           list_sort(list_filter(list_zip(keys, texts), lambda member: member[2] IS NOT NULL)) AS content
    FROM (SELECT DISTINCT *, try_cast(record AS JSON) AS doc FROM landed_records)
    WHERE json_type(doc) = 'OBJECT'
),
members AS (
    SELECT run_id, account_id, entity, page_no, pos, fetched_at, unnest(keys) AS key_name, unnest(texts) AS text,
           unnest(range(len(keys))) AS place, unnest(json_type(doc, '$.*')) AS json_kind
    FROM landed
),
typed_members AS (
    SELECT *, CASE WHEN json_kind NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_kind
                   WHEN regexp_full_match(text, '-?\d+') THEN 'INTEGER' ELSE 'FRACTION' END AS kind
    FROM members
),
sightings AS (
    SELECT * FROM landed WHERE record_id IS NOT NULL
),
current_versions AS (
    SELECT * FROM sightings
    QUALIFY row_number() OVER (PARTITION BY account_id, entity, record_id
        ORDER BY updated_at DESC NULLS LAST, fetched_at DESC, run_id DESC, page_no DESC, pos DESC) = 1
),
snapshot_records AS (
    SELECT s.*, started_at,
           dense_rank() OVER (PARTITION BY s.account_id, s.entity ORDER BY started_at, run_id) AS snapshot_no
    FROM sightings s JOIN export_runs r USING (run_id)
    WHERE max_records IS NULL AND filter_json IS NULL
    QUALIFY row_number() OVER (PARTITION BY s.account_id, s.entity, run_id, record_id ORDER BY page_no DESC, pos DESC) = 1
),
snapshots AS (
    SELECT account_id, entity, run_id, started_at, snapshot_no, count(*) AS record_count,
           snapshot_no = max(snapshot_no) OVER (PARTITION BY account_id, entity) AS is_latest
    FROM snapshot_records
    GROUP BY account_id, entity, run_id, started_at, snapshot_no
)
