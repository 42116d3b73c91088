-- Current value per (person, slug): snapshot at seq -1 plus first-arrival feed rows,
-- newest row above the person's last connection delete, deletes dropped.
WITH listing AS (
  SELECT coalesce(user_id, person_id, person_user_id) AS person_id, "values" AS vals,
         row_number() OVER () AS pos
  FROM connections),
snap AS (
  SELECT person_id, e.key AS slug, 'snapshot' AS event, -1::BIGINT AS seq, pos,
         e.value.value AS value, e.value.value_url AS value_url
  FROM (SELECT person_id, pos, unnest(map_entries(vals)) AS e FROM listing)),
feed AS (
  SELECT DISTINCT ON (seq) * FROM field_changes ORDER BY seq),
firsts AS (
  SELECT f.* FROM feed f
  WHERE f.id IS NULL OR f.seq = (SELECT min(g.seq) FROM feed g WHERE g.id = f.id)),
chg AS (
  SELECT coalesce(person_user_id, person_id) AS person_id, slug, event, seq, 0 AS pos, value, value_url
  FROM firsts
  WHERE event IN ('field_updated', 'field_deleted', 'connection_deleted')
    AND coalesce(person_user_id, person_id) IS NOT NULL),
allrows AS (SELECT * FROM snap UNION ALL SELECT * FROM chg),
cuts AS (
  SELECT person_id, max(seq) AS cut FROM allrows WHERE event = 'connection_deleted' GROUP BY person_id),
ranked AS (
  SELECT a.*, row_number() OVER (PARTITION BY a.person_id, a.slug ORDER BY a.seq DESC, a.pos DESC) AS rn
  FROM allrows a LEFT JOIN cuts c ON a.person_id = c.person_id
  WHERE a.event <> 'connection_deleted' AND (c.cut IS NULL OR a.seq > c.cut))
SELECT person_id, slug, value, value_url, seq FROM ranked WHERE rn = 1 AND event <> 'field_deleted'
