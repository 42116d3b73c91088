-- The connection behind each id that a workflow run names.
SELECT r.connection_id, c.key IS NOT NULL AS found, c.person_id, c.profile
FROM (SELECT DISTINCT connection_id FROM flow_runs) r
LEFT JOIN (
    SELECT coalesce(connection_id, id) AS key, coalesce(user_id, person_id, person_user_id) AS person_id,
        map_from_entries([(e.key, e.value.value) for e in map_entries("values") if e.value.value IS NOT NULL]) AS profile
    FROM connections
) c ON c.key = r.connection_id
