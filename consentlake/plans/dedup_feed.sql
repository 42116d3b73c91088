-- First arrival of each event id; rows without an id are all kept.
WITH feed AS (SELECT DISTINCT ON (seq) * FROM field_changes ORDER BY seq)
SELECT seq, id, event, coalesce(person_user_id, person_id) AS person_id
FROM feed f
WHERE id IS NULL OR seq = (SELECT min(g.seq) FROM feed g WHERE g.id = f.id)
