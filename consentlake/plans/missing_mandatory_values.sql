-- Mandatory request fields for which a connection has neither a value nor a file.
WITH fields AS (
    SELECT slug, arg_max({'label': label, 'provide': mandatory_provide, 'stay': mandatory_connected}, pos) AS f FROM field_catalog GROUP BY slug
), mandatory AS (
    SELECT slug, f.label AS label, coalesce(lower(trim(f.stay)) IN ('true', '1'), false) AS to_stay_connected
    FROM fields WHERE lower(trim(f.stay)) IN ('true', '1') OR lower(trim(f.provide)) IN ('true', '1')
)
SELECT coalesce(connection_id, id) AS connection_id, slug, coalesce(user_id, person_id, person_user_id) AS person_id, label, to_stay_connected
FROM connections, mandatory
WHERE coalesce(map_extract("values", slug)[1].value, '') = '' AND coalesce(map_extract("values", slug)[1].value_url, '') = ''
