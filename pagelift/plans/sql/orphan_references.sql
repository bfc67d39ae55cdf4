WITH links AS (
    SELECT account_id, entity, record_id, doc, unnest(['contactId', 'jobId', 'parentId']) AS key_name,
           unnest(['contacts', 'jobs', entity]) AS target
    FROM current_versions
)
SELECT account_id, entity, record_id, key_name, missing_id
FROM (SELECT *, doc ->> key_name AS missing_id FROM links) link
WHERE missing_id <> '' AND NOT EXISTS (
    SELECT 1 FROM sightings s WHERE s.account_id = link.account_id AND s.entity = target AND s.record_id = missing_id
)
