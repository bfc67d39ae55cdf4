SELECT entity, key_name, row_number() OVER (PARTITION BY entity ORDER BY earliest) - 1 AS ordinal,
       earliest.fetched_at AS first_seen_at, earliest.run_id AS first_run_id, last_seen_at
FROM (
    SELECT entity, key_name, min(struct_pack(fetched_at, run_id, page_no, pos, place)) AS earliest, max(fetched_at) AS last_seen_at
    FROM members
    GROUP BY ALL
)
