-- One row per connection: slug -> value map without file references, counts of entries and files.
SELECT coalesce(connection_id, id) AS connection_id,
       coalesce(user_id, person_id, person_user_id) AS person_id,
       map_from_entries(list_filter(map_entries("values"), lambda e: e.value.value IS NOT NULL)
                        .list_transform(lambda e: struct_pack(k := e.key, v := e.value.value))) AS profile,
       cardinality("values")::INT AS n_values,
       len(list_filter(map_entries("values"), lambda e: e.value.value IS NULL AND e.value.value_url IS NOT NULL))::INT AS n_files
FROM connections
