WITH filtered AS (
    SELECT run_id,
           try_cast(regexp_extract(try_cast(filter_json AS JSON) ->> 'lastUpdate', '^\d{4}-\d\d-\d\d$') AS DATE) AS since_date
    FROM export_runs
)
SELECT run_id, since_date, count(*) FILTER (updated_at >= since_date) AS in_range,
       count(*) FILTER (updated_at < since_date) AS too_old, count(*) - count(updated_at) AS undated,
       min(updated_at) AS oldest_update
FROM filtered JOIN landed USING (run_id)
WHERE since_date IS NOT NULL
GROUP BY ALL
