-- Distinct flow ids per (name, version); usable when exactly one.
SELECT flow_name, flow_version, list_sort(list(DISTINCT flow_id)) AS flow_ids,
       count(DISTINCT flow_id)::INT AS n, count(DISTINCT flow_id) = 1 AS usable,
       CASE WHEN count(DISTINCT flow_id) = 1 THEN min(flow_id) END AS flow_id
FROM flow_definitions GROUP BY ALL
