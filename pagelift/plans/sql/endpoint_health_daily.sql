SELECT entity, fetched_at::DATE AS fetch_date, count(*) AS pages,
       count(*) FILTER (status IS NULL) AS lost,
       count(*) FILTER (status IN (401, 403)) AS denied,
       count(*) FILTER (status = 429) AS throttled,
       count(*) FILTER (status >= 400 AND status NOT IN (401, 403, 429)) AS other_errors,
       count(*) FILTER (status < 400 AND NOT is_json) AS not_json,
       sum(list_length)::BIGINT AS elements,
       coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes,
       avg(elapsed_ms::DOUBLE) AS mean_elapsed_ms
FROM listed_pages
GROUP BY ALL
