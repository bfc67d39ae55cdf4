SELECT run_id, key_name, row_number() OVER (PARTITION BY run_id ORDER BY earliest) - 1 AS ordinal,
       earliest[1] AS first_page, earliest[2]::INT AS first_pos
FROM (SELECT run_id, key_name, min([page_no, pos, place]) AS earliest FROM members GROUP BY ALL)
