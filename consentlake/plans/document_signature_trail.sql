-- One row per entry of each document's signature trail, 0-based position.
SELECT id, (u.pos - 1)::INT AS pos, u.s.action AS action, u.s.method AS method
FROM (SELECT id, unnest(signatures) AS s, generate_subscripts(signatures, 1) AS pos FROM company_documents) u
