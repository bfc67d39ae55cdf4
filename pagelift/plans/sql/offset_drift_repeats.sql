SELECT run_id, account_id, entity, record_id, count(*) AS sightings, min(page_no) AS first_page,
       max(page_no) AS last_page, count(DISTINCT content) > 1 AS is_conflicting
FROM sightings
GROUP BY ALL
HAVING count(*) > 1
