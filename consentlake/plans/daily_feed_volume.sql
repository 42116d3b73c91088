-- Daily volume per event: rows, replays (id seen at a smaller seq) and distinct persons.
WITH feed AS (SELECT DISTINCT ON (seq) * FROM field_changes ORDER BY seq)
SELECT CAST(timezone('UTC', ingested_at) AS DATE) AS day, event, count(*) AS n,
       count(*) FILTER (WHERE id IS NOT NULL AND EXISTS (
           SELECT 1 FROM feed g WHERE g.id = f.id AND g.seq < f.seq)) AS n_replays,
       count(DISTINCT coalesce(person_user_id, person_id)) AS n_persons
FROM feed f GROUP BY 1, 2
