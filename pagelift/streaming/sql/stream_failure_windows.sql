SELECT entity, time_bucket(INTERVAL 15 MINUTE, fetched_at) - to_minutes(back) AS window_start, count(*) AS pages,
       count(*) FILTER (failed) AS failed_pages, count(*) FILTER (failed) / count(*) AS failure_share,
       count(*) FILTER (landed_at > fetched_at + INTERVAL 10 MINUTE) AS late_pages
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM bodies)
GROUP BY ALL
