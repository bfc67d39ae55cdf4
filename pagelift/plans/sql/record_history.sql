WITH ordered AS (
    SELECT *, row_number() OVER fetched AS sighting_no, count(*) OVER same_record AS total
    FROM sightings
    WINDOW same_record AS (PARTITION BY account_id, entity, record_id),
           fetched AS (PARTITION BY account_id, entity, record_id ORDER BY fetched_at, run_id, page_no, pos)
    QUALIFY content IS DISTINCT FROM lag(content) OVER fetched
)
SELECT account_id, entity, record_id, (row_number() OVER versions)::INT AS version_no, fetched_at AS valid_from,
       lead(fetched_at) OVER versions AS valid_to,
       coalesce(lead(sighting_no) OVER versions, total + 1) - sighting_no AS sightings, record
FROM ordered
WINDOW versions AS (PARTITION BY account_id, entity, record_id ORDER BY sighting_no)
