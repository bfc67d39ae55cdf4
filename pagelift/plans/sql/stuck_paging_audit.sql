WITH signed AS (
    SELECT *, list_transform(items, lambda item: coalesce(item ->> 'id', '')) AS ids FROM listed_pages WHERE NOT failed
), stretches AS (
    SELECT *, page_no - row_number() OVER (PARTITION BY run_id, ids ORDER BY page_no) AS stretch
    FROM signed
    WHERE list_max(ids) <> ''
)
SELECT run_id, min(page_no) AS first_page, max(page_no) AS last_page, (count(*) - 1) * len(ids) AS repeated_elements
FROM stretches
GROUP BY run_id, ids, stretch
HAVING count(*) > 1
