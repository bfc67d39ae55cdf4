SELECT run_id, page_no, pos, doc ->> 'id' AS id, doc ->> 'name' AS name, doc ->> 'email' AS email,
       doc ->> 'phone' AS phone, doc ->> 'active' AS active, doc ->> 'address' AS address, doc ->> 'tags' AS tags,
       doc ->> 'note' AS note, doc ->> 'ID' AS upper_id, doc ->> '/geo.lat' AS dotted_lat,
       len(list_filter(list_distinct(keys), lambda key: key NOT IN
           ('id', 'name', 'email', 'phone', 'active', 'address', 'tags', 'note', 'ID', 'geo.lat')))::INT AS other_keys
FROM landed
WHERE entity = 'contacts'
