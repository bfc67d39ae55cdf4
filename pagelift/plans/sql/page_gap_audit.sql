WITH numbers AS (
    SELECT run_id, unnest(range(max(page_no) + 1)) AS page_no FROM api_pages GROUP BY run_id
), unfilled AS (
    SELECT run_id, page_no, failed, page_no - row_number() OVER (PARTITION BY run_id ORDER BY page_no) AS stretch
    FROM numbers LEFT JOIN bodies USING (run_id, page_no)
    WHERE failed IS NOT false
)
SELECT run_id, min(page_no) AS first_page, max(page_no) AS last_page,
       count(*) - count(failed) AS absent_pages, count(failed) AS failed_pages
FROM unfilled
GROUP BY run_id, stretch
