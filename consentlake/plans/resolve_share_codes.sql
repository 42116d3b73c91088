-- Share code of each person's first listed connection that has one.
WITH c AS (
  SELECT row_number() OVER () AS ord, coalesce(user_id, person_id, person_user_id) AS person,
         share_code, coalesce(connection_id, id) AS cid FROM connections),
f AS (SELECT person, arg_min(share_code, ord) AS share_code, arg_min(cid, ord) AS connection_id
      FROM c WHERE share_code IS NOT NULL AND share_code <> '' GROUP BY person)
SELECT d.id, d.person_user_id, f.share_code, f.connection_id, f.share_code IS NOT NULL AS resolved
FROM company_documents d LEFT JOIN f ON f.person = d.person_user_id
WHERE d.person_user_id IS NOT NULL
