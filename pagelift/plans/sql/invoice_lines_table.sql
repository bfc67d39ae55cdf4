WITH items AS (
    SELECT account_id, record_id, unnest(listed) AS line, unnest(range(len(listed))) AS line_no,
           '^-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?$' AS json_number
    FROM (SELECT *, doc -> '$.lines[*]' AS listed FROM current_versions WHERE entity = 'invoices')
)
SELECT account_id, record_id AS invoice_id, line_no::INT AS line_no, line ->> 'sku' AS sku,
       try_cast(regexp_extract(line ->> 'qty', json_number) AS DOUBLE) AS qty,
       try_cast(regexp_extract(line ->> 'price', json_number) AS DOUBLE) AS price
FROM items
WHERE json_type(line) = 'OBJECT'
