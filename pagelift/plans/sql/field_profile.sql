SELECT entity, key_name, records - count(*) AS absent,
       count(*) FILTER (kind = 'NULL') AS nulls, count(*) FILTER (kind = 'VARCHAR') AS strings,
       count(*) FILTER (kind = 'INTEGER') AS integers, count(*) FILTER (kind = 'FRACTION') AS fractions,
       count(*) FILTER (kind = 'BOOLEAN') AS booleans, count(*) FILTER (kind = 'ARRAY') AS arrays,
       count(*) FILTER (kind = 'OBJECT') AS objects, (max(length(text)) FILTER (kind = 'VARCHAR'))::INT AS max_length
FROM typed_members JOIN (SELECT entity, count(*) AS records FROM landed GROUP BY entity) USING (entity)
GROUP BY entity, key_name, records
