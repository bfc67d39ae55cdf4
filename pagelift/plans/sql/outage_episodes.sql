WITH failures AS (
    SELECT *, fetched_at - lag(fetched_at) OVER (PARTITION BY entity ORDER BY fetched_at) > INTERVAL 10 MINUTE AS starts
    FROM bodies
    WHERE status IS NULL OR status >= 500
)
SELECT entity, min(fetched_at) AS first_at, max(fetched_at) AS last_at, count(*) AS failed_pages,
       count(DISTINCT run_id) AS runs, count(DISTINCT account_id) AS accounts
FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY entity ORDER BY fetched_at) AS episode FROM failures)
GROUP BY entity, episode
