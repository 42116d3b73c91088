-- Consent decision per (person, slug) from first-arrival consent events after the last connection delete.
WITH feed AS (SELECT DISTINCT ON (seq) * FROM field_changes ORDER BY seq),
r AS (
  SELECT seq, event, slug, coalesce(person_user_id, person_id) AS person_id FROM feed f
  WHERE (id IS NULL OR seq = (SELECT min(g.seq) FROM feed g WHERE g.id = f.id))
    AND coalesce(person_user_id, person_id) IS NOT NULL),
cuts AS (SELECT person_id, max(seq) AS cut FROM r WHERE event = 'connection_deleted' GROUP BY person_id),
c AS (
  SELECT r.* FROM r LEFT JOIN cuts USING (person_id)
  WHERE r.event IN ('consent_accepted', 'consent_declined') AND (cut IS NULL OR r.seq > cut))
SELECT person_id, slug,
       CASE WHEN arg_max(event, seq) = 'consent_accepted' THEN 'accepted' ELSE 'declined' END AS decision,
       max(seq) AS decided_seq, count(DISTINCT seq) AS n_events
FROM c GROUP BY person_id, slug
