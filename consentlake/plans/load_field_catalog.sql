-- One row per slug from its largest-pos row, flags folded.
WITH r AS (SELECT *, row_number() OVER (PARTITION BY slug ORDER BY pos DESC) AS rn FROM field_catalog)
SELECT slug, pos, label, type,
       coalesce(lower(trim(one_time)) IN ('true', '1'), false) AS one_time,
       coalesce(lower(trim(mandatory_provide)) IN ('true', '1'), false)
         OR coalesce(lower(trim(mandatory_connected)) IN ('true', '1'), false) AS mandatory,
       audience, flow_id
FROM r WHERE rn = 1
