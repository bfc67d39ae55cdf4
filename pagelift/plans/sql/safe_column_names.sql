WITH named AS (
    SELECT entity, key_name, min([run_id, page_no, pos, place]) AS earliest,
           lower(trim(regexp_replace(key_name, '[^A-Za-z0-9]+', '_', 'g'), '_')) AS plain
    FROM members
    GROUP BY entity, key_name
)
SELECT entity, key_name, base_name,
       concat(base_name, '__' || nullif(row_number() OVER (PARTITION BY entity, base_name ORDER BY earliest), 1)) AS column_name
FROM (SELECT *, if(plain >= 'a', plain, 'c_' || plain) AS base_name FROM named)
