WITH seen AS (
    SELECT account_id, entity, key_name, count(text) AS filled,
           coalesce(string_agg(DISTINCT kind, ' ' ORDER BY kind) FILTER (kind <> 'NULL'), 'VOID') AS kinds,
           count(try_cast(text AS BIGINT)) = count(text) AS fits, max(length(ltrim(text, '-'))) AS digits
    FROM typed_members
    GROUP BY ALL
)
SELECT account_id, entity, key_name,
       CASE WHEN kinds IN ('VOID', 'BOOLEAN', 'ARRAY', 'OBJECT') THEN lower(kinds)
            WHEN kinds = 'INTEGER' AND digits <= 38 THEN if(fits, 'bigint', 'decimal')
            WHEN kinds IN ('FRACTION', 'FRACTION INTEGER') THEN 'double'
            ELSE 'string' END AS column_type,
       filled < records AS is_nullable
FROM seen JOIN (SELECT account_id, entity, count(*) AS records FROM landed GROUP BY ALL) USING (account_id, entity)
