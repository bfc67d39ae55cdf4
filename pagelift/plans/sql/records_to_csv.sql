WITH numbered AS (
    SELECT run_id, page_no, pos, count(*) OVER (PARTITION BY entity) AS row_count,
           row_number() OVER (PARTITION BY entity ORDER BY run_id, page_no, pos) - 1 AS row_no
    FROM landed
)
SELECT entity, (row_number() OVER (PARTITION BY entity ORDER BY min([row_no, place])) - 1)::INT AS col_no,
       key_name AS column_name, row_count, count(*) FILTER (text <> '') AS filled_cells,
       coalesce(sum(length(text)), 0)::BIGINT AS total_chars,
       min(row_no) FILTER (text <> '') AS first_filled, max(row_no) FILTER (text <> '') AS last_filled
FROM members JOIN numbered USING (run_id, page_no, pos)
GROUP BY entity, key_name, row_count
