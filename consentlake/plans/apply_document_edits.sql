-- Documents after their logged edits; deleted ones are gone.
WITH applied AS (
    SELECT * FROM document_edits
    WHERE action = 'delete' OR (action = 'status' AND status IS NOT NULL) OR (action = 'update' AND coalesce(name, description, metadata) IS NOT NULL)
)
SELECT d.id,
    coalesce(arg_max(a.status, a.seq) FILTER (a.action = 'status'), any_value(d.status)) AS status,
    coalesce(arg_max(a.name, a.seq) FILTER (a.action = 'update'), any_value(d.name)) AS name,
    coalesce(arg_max(a.description, a.seq) FILTER (a.action = 'update'), any_value(d.description)) AS description,
    coalesce(arg_max(a.metadata, a.seq) FILTER (a.action = 'update'), any_value(d.metadata)) AS metadata,
    count(a.seq) AS n_edits
FROM company_documents d LEFT JOIN applied a ON a.document_id = d.id
GROUP BY d.id
HAVING NOT coalesce(bool_or(a.action = 'delete'), false)
