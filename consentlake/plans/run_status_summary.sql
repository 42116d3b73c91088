-- Runs per flow, version, status and current node, and how many carry a document.
SELECT flow_id, flow_version, status, current_node, count(*) AS n, count(document_id) AS n_with_document
FROM flow_runs GROUP BY ALL
