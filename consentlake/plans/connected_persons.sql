-- Connected or not, by the newest first-arrival lifecycle event per person.
WITH feed AS (SELECT DISTINCT ON (seq) * FROM field_changes ORDER BY seq),
r AS (
  SELECT seq, event, coalesce(person_user_id, person_id) AS person_id FROM feed f
  WHERE (id IS NULL OR seq = (SELECT min(g.seq) FROM feed g WHERE g.id = f.id))
    AND event IN ('connection_created', 'connection_deleted')
    AND coalesce(person_user_id, person_id) IS NOT NULL)
SELECT person_id, arg_max(event, seq) = 'connection_created' AS connected, max(seq) AS last_seq,
       count(DISTINCT CASE WHEN event = 'connection_deleted' THEN seq END) AS n_deletes
FROM r GROUP BY person_id
